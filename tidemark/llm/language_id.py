"""Language identification by prediction by partial matching.

Each language has a context tree: how often each byte followed each context of
up to four bytes.  The code length of a text under a language is the sum of its
bytes' costs, each predicted from the longest context that the language knows;
an unknown byte pays the context's escape cost and is tried in the next shorter
one.  Statistics are frozen after training.  The language with the shortest
code wins.  The trees are compiled to tables of exact costs, so that scoring a
text is a few array look-ups per byte.

Every language of the training texts is learned.  Languages are compiled and
scored in groups, one group after another, so that memory does not grow with
their number.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import Scratch, prepare, read_table

# Longest run of bytes counted: contexts have one byte less.
LONGEST = 5
# Documents that a language is learned from, and languages of a group.  Both
# bound a group's tables, which are broadcast.
TRAINING_DOCUMENTS = 300
GROUP = 8
# Bits by which a text's code must exceed its plain bytes to count as foreign.
DOUBT = 64
# Stands for no language.
UNKNOWN = "und"


def normalised(text: str) -> bytes:
    """Lower-cased letters in UTF-8 with single spaces for all that ASCII has
    besides, after a start of spaces that serves as first context."""
    return b" " * (LONGEST - 1) + b" ".join(text.lower().encode().translate(_LETTERS).split()) + b" "


_LETTER = re.compile(r"[^\W\d_]")
_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def _joined(texts):
    """The normalised texts as one array, where each begins, and the number of
    bytes that every position may look back on."""
    import numpy as np

    parts = [normalised(t or "") for t in texts]
    data = np.frombuffer(b"".join(parts), "u1").astype("u8")
    begins = np.cumsum([0, *map(len, parts)])
    return data, begins


def _runs(data, size: int):
    """For every byte, the number made of it and of the ``size - 1`` before it."""
    import numpy as np

    key = data.copy()
    for back in range(1, size):
        key[back:] |= data[:-back] << np.uint64(8 * back)
    return key


class _Table:
    """Finds the row of a key among distinct keys, by open hashing: keys that
    meet in a slot go on to the next, smaller table."""

    def __init__(self, keys):
        import numpy as np

        self.tiers, rows = [], np.arange(len(keys))
        while len(rows):
            bits = max(4, int(np.ceil(np.log2(2 * len(rows)))))
            factor = np.uint64(0x9E3779B97F4A7C15 + 2 * len(self.tiers))
            slots = (keys[rows] * factor) >> np.uint64(64 - bits)
            place = np.full(1 << bits, -1, "i4")
            place[slots] = rows
            held = np.where(place >= 0, keys[place], np.uint64(0xFFFFFFFFFFFFFFFF))
            self.tiers.append((factor, np.uint64(64 - bits), held, place))
            rows = rows[place[slots] != rows]

    def find(self, keys):
        """Rows, or -1."""
        import numpy as np

        out = np.full(len(keys), -1, "i4")
        left = np.arange(len(keys))
        for factor, shift, held, place in self.tiers:
            slots = (keys * factor) >> shift
            hit = held[slots] == keys
            out[left[hit]] = place[slots[hit]]
            left, keys = left[~hit], keys[~hit]
        return out


class Trees:
    """Compiled context trees of some languages: per run length, a table of runs with the cost of
    their last byte and the cost of escaping from the run as a context."""

    def __init__(self, languages: list[str], counts):
        """``counts``: (size, run, language number, n) as arrays."""
        import numpy as np

        self.languages, self.levels = languages, []
        size, run, language, n = counts
        costs = None
        for k in range(1, LONGEST + 1):
            own = size == k
            # The start of a text is a context, though no run ends there.
            runs = run[own].view("u8")
            keys = np.unique(np.concatenate([runs, run[size == k + 1].view("u8") >> np.uint64(8)]))
            seen = np.zeros((len(keys), len(languages)))
            seen[np.searchsorted(keys, runs), language[own]] = n[own]
            context, owner = np.unique(keys >> np.uint64(8), return_inverse=True)
            total, kinds = (np.zeros((len(context), len(languages))) for _ in range(2))
            np.add.at(total, owner, seen)
            np.add.at(kinds, owner, seen > 0)
            with np.errstate(divide="ignore", invalid="ignore"):
                escape = np.where(total > 0, np.log2((total + kinds) / kinds), 0.0)
                known = np.log2((total + kinds)[owner] / seen)
            if k == 1:
                shorter = np.full(seen.shape, 8.0)
                self.start = escape[0] if len(escape) else np.zeros(len(languages))
            else:
                table, below = self.levels[-1][0], costs
                shorter = below[table.find(keys & np.uint64((1 << 8 * (k - 1)) - 1))]
                at = table.find(context)
                self.levels[-1][2][at[at >= 0]] = escape[at >= 0]
            costs = np.where(seen > 0, known, escape[owner] + shorter)
            self.levels.append((_Table(keys), costs.astype("f4"), np.zeros(costs.shape, "f4")))

    def code_lengths(self, texts):
        """Bits of every text under every language."""
        import numpy as np

        out = np.zeros((len(texts), len(self.languages)))
        step = max(1, len(texts) * len(self.languages) // 400)
        for at in range(0, len(texts), max(1, len(texts) // step)):
            part = texts[at : at + max(1, len(texts) // step)]
            data, begins = _joined(part)
            keys = _runs(data, LONGEST)
            first = np.zeros(len(data), bool)
            for back in range(LONGEST - 1):
                first[begins[:-1] + back] = True
            cost = np.zeros((len(data), len(self.languages)), "f4")
            left = np.flatnonzero(~first)
            for k in range(LONGEST, 0, -1):
                table, costs, _ = self.levels[k - 1]
                key = keys[left] & np.uint64((1 << 8 * k) - 1)
                row = table.find(key)
                hit = row >= 0
                cost[left[hit]] += costs[row[hit]]
                left, key = left[~hit], key[~hit]
                if not len(left):
                    break
                if k > 1:
                    context, _, escapes = self.levels[k - 2]
                    row = context.find(key >> np.uint64(8))
                    cost[left[row >= 0]] += escapes[row[row >= 0]]
                else:
                    cost[left] += self.start + 8.0
            out[at : at + len(part)] = np.add.reduceat(cost, begins[:-1], axis=0, dtype="f8")
        return out


class Model:
    """All languages in order, and the broadcast ``Trees`` of each group."""

    def __init__(self, languages: list[str], groups: list):
        self.languages, self.groups = languages, groups

    def code_lengths(self, texts):
        """Bits of every text under every language."""
        import numpy as np

        return np.hstack([group.value.code_lengths(texts) for group in self.groups])


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> Model:
    """Learn all languages of ``docs`` from ``TRAINING_DOCUMENTS`` whole texts
    each, chosen by a hash of their ids.  Rows without a letter or a language teach
    nothing, so a language that has only such rows is none; no usable row gives a
    model without languages."""
    import numpy as np
    from pyspark.sql import Window

    spark = prepare(docs.sparkSession)
    usable = F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}")
    docs = docs.where(usable)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(lang_col).alias("lang"))
    languages = sorted(r["lang"] for r in rows.select("lang").distinct().collect())
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (
        rows.withColumn("n", F.row_number().over(order)).where(F.col("n") <= TRAINING_DOCUMENTS).select("doc_id").distinct()
    )
    sample = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    sample = sample.join(F.broadcast(chosen), "doc_id").select("text", "lang")
    if len(languages) > GROUP:  # read once per group
        sample = Scratch(spark, "languages").keep(sample, "sample")

    def trees(group: list[str]) -> Trees:
        number = {lang: i for i, lang in enumerate(group)}

        def count(batches):
            for batch in batches:
                texts, langs = (c.to_pylist() for c in batch.columns)
                for lang in set(langs):
                    data, begins = _joined([t for t, x in zip(texts, langs) if x == lang])
                    inner = np.ones(len(data), bool)
                    for back in range(LONGEST - 1):
                        inner[begins[:-1] + back] = False
                    for size in range(1, LONGEST + 1):
                        runs, n = np.unique(_runs(data, size)[inner], return_counts=True)
                        yield pa.RecordBatch.from_pydict(
                            {
                                "size": np.full(len(n), size, "i8"),
                                "run": runs.view("i8"),
                                "language": np.full(len(n), number[lang], "i8"),
                                "n": n,
                            }
                        )

        counts = (
            sample.where(F.col("lang").isin(group))
            .mapInArrow(count, "size long, run long, language long, n long")
            .groupBy("size", "run", "language")
            .agg(F.sum("n").alias("n"))
            .toArrow()
        )
        return Trees(group, [counts[c].to_numpy() for c in ("size", "run", "language", "n")])

    groups = [languages[at : at + GROUP] for at in range(0, len(languages), GROUP)]
    return Model(languages, [spark.sparkContext.broadcast(trees(group)) for group in groups])


def identify(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``foreign`` of every row of ``docs``.

    ``score`` is the language's probability given the code lengths, all
    languages being equally likely before.  A null text, or one without a
    letter, is ``und`` with score 0, as is every text if no language is known.
    Equal code lengths go to the first language by name.

    ``foreign`` marks texts in none of the languages: even the nearest one codes
    them ``DOUBT`` bits longer than plain bytes would be, so chance does not
    explain it, and a short text of unusual words is not yet foreign.
    """
    spark = prepare(docs.sparkSession)
    # ``bits`` is the shortest code so far; ``weight`` adds up the languages'
    # probabilities relative to that of the best.
    best = "doc_id long, lang_pred string, bits double, weight double, n_bytes long"

    def scorer(trees, names: list[str]):
        def run(batches):
            import numpy as np

            model = trees.value
            for batch in batches:
                texts = batch["text"].to_pylist()
                langs = np.array(batch["lang_pred"].to_pylist(), object)
                bits, weight = (batch[c].to_numpy().copy() for c in ("bits", "weight"))
                if known := [i for i, t in enumerate(texts) if t and _LETTER.search(t)]:
                    new = model.code_lengths([texts[i] for i in known])
                    old, least = bits[known], np.minimum(bits[known], new.min(1))
                    langs[known] = np.where(least < old, np.array(model.languages, object)[new.argmin(1)], langs[known])
                    weight[known] = weight[known] * np.exp2(least - old) + np.exp2(least[:, None] - new).sum(1)
                    bits[known] = least
                out = {"lang_pred": pa.array(langs, pa.string()), "bits": pa.array(bits), "weight": pa.array(weight)}
                yield pa.RecordBatch.from_arrays([out[c] if c in out else batch[c] for c in names], names)

        return run

    found = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.col(text_col).alias("text"),
        F.lit(UNKNOWN).alias("lang_pred"),
        F.lit(float("inf")).alias("bits"),
        F.lit(0.0).alias("weight"),
        F.octet_length(text_col).cast("long").alias("n_bytes"),
    )
    scratch = Scratch(spark, "languages") if len(model.groups) > 1 else None
    for i, trees in enumerate(model.groups, 1):
        if i == len(model.groups):
            found = found.mapInArrow(scorer(trees, ["doc_id", "lang_pred", "bits", "weight", "n_bytes"]), best)
        else:  # written, so that no two groups are in memory at once
            step = found.mapInArrow(scorer(trees, ["doc_id", "lang_pred", "bits", "weight", "n_bytes", "text"]), f"{best}, text string")
            found = scratch.keep(step, f"group-{i}")
            scratch.drop(f"group-{i - 1}")
    score = F.when(F.col("weight") > 0, 1 / F.col("weight")).otherwise(0.0)
    foreign = (F.col("weight") > 0) & (F.col("bits") > 8 * F.col("n_bytes") + F.lit(DOUBT))
    return found.select("doc_id", "lang_pred", score.alias("score"), foreign.alias("foreign"))


def has_letter(texts: pa.Array) -> pa.Array:
    """Whether each text has a letter, as ``identify`` asks; a null has none."""
    return pa.array([bool(t and _LETTER.search(t)) for t in texts.to_pylist()], pa.bool_())


def fold_of(id_col: str, folds: int):
    """A fixed fold number from the CRC-32 of an id's decimal text."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; a quarter is held out from training."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text", "lang")
    held_out = F.coalesce(fold_of("doc_id", 4) == 2, F.lit(False))
    found = identify(docs, train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
