"""Line deduplication with levelled, sorted runs of line hashes.

The index is a set of runs: Parquet tables of (line hash, number of documents,
largest document id), each sorted by hash.  A batch of documents adds one run
at level 0; once a level holds ``fan_in`` runs, they are merged into one run of
the next level, so every hash is rewritten only once per level.  The batch's
own lines are then merge-anti-joined with the runs: what matches a repeated
line held by a later document goes, the rest stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import Scratch, prepare, read_table

# Keys shorter than this many code points are never removed.
MIN_CHARS = 20
# A key found in at least this many documents is boilerplate.
MIN_DOCS = 3
# Runs of one level that are merged into a run of the next level.
FAN_IN = 8

_SPACE = b" \t\n\v\f\r"


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """The 128-bit hash of a stripped, lower-cased line; None if it is short."""
    from hashlib import blake2b

    line = line.strip(_SPACE).lower()
    if len(line) < min_chars:
        return None
    if not line.isascii() and len(line.decode("utf-8", "replace")) < min_chars:
        return None
    return blake2b(line, digest_size=16).digest()


class LineRuns:
    """The levelled runs under one folder, listed by numbered manifests.

    A manifest is written after its runs, so a reader sees the state before or
    after a batch, never between.  Runs that were merged stay on disk for
    readers of older manifests; the owner of the folder may delete them.
    """

    RUN = "key binary, n_docs long, last_doc long"

    def __init__(self, spark: SparkSession, root: str, fan_in: int = FAN_IN):
        self.spark, self.root, self.fan_in = spark, root, fan_in
        self.version, self.runs = 0, []
        while self._exists(f"{root}/manifest-{self.version + 1}/_SUCCESS"):
            self.version += 1
        if self.version:
            rows = spark.read.schema("level int, name string").json(f"{root}/manifest-{self.version}")
            self.runs = [(r["level"], r["name"]) for r in rows.collect()]

    def _exists(self, path: str) -> bool:
        p = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(p)

    def _read(self, names: list[str]) -> DataFrame:
        return self.spark.read.schema(self.RUN).parquet(*[f"{self.root}/{n}" for n in names])

    def _write(self, counts: DataFrame, level: int) -> None:
        import uuid

        name = f"run-{level}-{uuid.uuid4().hex}"
        merged = counts.groupBy("key").agg(
            F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc")
        )
        merged.sortWithinPartitions("key").write.parquet(f"{self.root}/{name}")
        self.runs.append((level, name))

    def add(self, counts: DataFrame) -> None:
        """Add a batch's (key, n_docs, last_doc) rows as a run; compact full levels."""
        self._write(counts, 0)
        level = 0
        while len(full := [n for lv, n in self.runs if lv == level]) >= self.fan_in:
            self._write(self._read(full), level + 1)
            self.runs = [r for r in self.runs if r[1] not in full]
            level += 1
        self.version += 1
        manifest = self.spark.createDataFrame(self.runs, "level int, name string")
        manifest.coalesce(1).write.json(f"{self.root}/manifest-{self.version}")

    def totals(self) -> DataFrame:
        """Every key once, with its number of documents and its last document."""
        runs = self._read([n for _, n in self.runs])
        if len(self.runs) == 1:
            return runs
        return runs.groupBy("key").agg(
            F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc")
        )


def deduplicate_lines(
    docs: DataFrame,
    runs: LineRuns,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_chars: int = MIN_CHARS,
    min_docs: int = MIN_DOCS,
) -> DataFrame:
    """Add ``docs`` to ``runs`` and remove its repeated lines.

    A line's key is the line stripped of ASCII white space and lower-cased in
    A-Z.  Keys of at least ``min_chars`` code points that the runs (this batch
    included) hold for at least ``min_docs`` documents lose all their lines but
    those of the document with the largest id.

    Returns one row per input row: ``doc_id``, ``text`` (what is left, joined
    by newlines), ``n_lines`` (before), ``n_dropped``.  A null or empty text is
    one empty line.  A row without an id keeps all its lines.  Rows repeated
    with the same id count as documents of their own and are treated alike.
    Other columns are ignored.
    """
    spark = prepare(docs.sparkSession)
    scratch = Scratch(spark, "line-dedup")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))

    def keys(batches):
        import pyarrow as pa

        for batch in batches:
            ids, found = [], []
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                own = {line_key(x, min_chars) for x in (text or "").encode().split(b"\n")} - {None}
                ids += [doc_id] * len(own)
                found += own
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(found, pa.binary())], ["doc_id", "key"]
            )

    lines = scratch.keep(texts.mapInArrow(keys, "doc_id long, key binary"), "lines")
    runs.add(
        lines.groupBy("key").agg(F.count(F.lit(1)).alias("n_docs"), F.max("doc_id").alias("last_doc"))
    )
    repeated = runs.totals().where(F.col("n_docs") >= min_docs).hint("merge")
    stays = lines.alias("l").join(
        repeated.alias("r"),
        (F.col("l.key") == F.col("r.key")) & (F.col("l.doc_id") < F.col("r.last_doc")),
        "left_anti",
    )
    # A document's keys are no more than its own lines.
    kept = stays.where("doc_id is not null").groupBy("doc_id").agg(F.collect_set("key").alias("stays"))

    def rebuild(batches):
        import pyarrow as pa

        for batch in batches:
            out = []
            for doc_id, text, stays in zip(*(c.to_pylist() for c in batch.columns)):
                parts = (text or "").encode().split(b"\n")
                left, stays = parts, set(stays or ())
                if doc_id is not None:
                    left = [x for x in parts if (k := line_key(x, min_chars)) is None or k in stays]
                out.append((doc_id, b"\n".join(left).decode(), len(parts), len(parts) - len(left)))
            columns = list(zip(*out)) or [[]] * 4
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)],
                ["doc_id", "text", "n_lines", "n_dropped"],
            )

    return (
        texts.join(kept, "doc_id", "left")
        .select("doc_id", "text", "stays")
        .mapInArrow(rebuild, "doc_id long, text string, n_lines long, n_dropped long")
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table without its repeated lines, as digests."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    runs = LineRuns(spark, Scratch(spark, "line-runs").root)
    return deduplicate_lines(docs, runs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )
