"""Packing of tokenized documents into fixed-length training sequences.

Hierarchical residual packing.  Each task packs its own pieces best-fit
decreasing, a bounded number of tokens at a time.  Full bins are done; the others
become items of the next round, where the bins of several tasks meet and are
packed best-fit again, until one group is left.  Tokens are written once and never
shuffled: the rounds see one small row per bin.

Two bins join only if one of them is at most half full, and a packing leaves at
most one such bin.  With ``k`` of them in all, at most ``k`` of the fuller bins
take anything in, and the ``k`` emptiest of a group serve as well as any others.
So a group needs only its ``2 k`` emptiest bins: no sequence could be saved with
the rest.
"""

from __future__ import annotations

import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.bpe import tokenizer_file
from tidemark.llm.common import Scratch, prepare, read_table

# Tokens per sequence.
CAPACITY = 2048
# Id that ends every document.
END_ID = 0
# Tokens that a task holds and packs at a time, and tokens of a batch that it
# hands to Spark.  A longer document is held whole.
HELD_TOKENS = 1 << 24
BATCH_TOKENS = 1 << 20
# Groups of bins merged into one in a round.
FAN_IN = 8


def encoder(model_json: str):
    """A fast encoder with the ids of a byte-level BPE file."""
    import tiktoken

    from tidemark.llm.bpe import ByteBpe

    bpe = ByteBpe(model_json)
    special = set(bpe.special.values())
    ranks = {b: i for i, b in bpe.token_bytes.items() if i not in special}
    merged = [t for t, _ in sorted(bpe.rank.items(), key=lambda x: x[1]) if bpe.rank[t] >= 0]
    if merged != sorted(merged):
        raise ValueError("ids are not in the order of the merges")
    return tiktoken.Encoding("file", pat_str=bpe.pattern, mergeable_ranks=ranks, special_tokens=bpe.special)


def best_fit(sizes: list[int], capacity: int) -> list[tuple[int, int]]:
    """Best-fit decreasing: the (bin, offset) of every item.

    Bins with equal free space are interchangeable, so one stack per free
    space and a bit set of the stacks in use find the tightest bin at once.
    """
    free: list[list[int]] = [[] for _ in range(capacity + 1)]
    in_use, bins = 0, 0
    out: list[tuple[int, int]] = [(0, 0)] * len(sizes)
    for item in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        size = sizes[item]
        if fits := in_use >> size:
            room = size + (fits & -fits).bit_length() - 1
            place = free[room].pop()
            if not free[room]:
                in_use &= ~(1 << room)
        else:
            room, place, bins = capacity, bins, bins + 1
        out[item] = (place, capacity - room)
        if left := room - size:
            free[left].append(place)
            in_use |= 1 << left
    return out


def _pieces(n: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: full ones, after a shorter first."""
    head = n % capacity or capacity
    return [(0, head)] + [(at, capacity) for at in range(head, n, capacity)]


def pack_documents(
    docs: DataFrame,
    model_json: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = CAPACITY,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize ``docs``, end each with ``end_id`` and pack them into sequences.

    Only documents longer than ``capacity`` are cut.  Returns one row per
    piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids`` (the piece's
    tokens), ``sequence_id`` and ``offset``.  Within a sequence the pieces follow
    each other without gaps, so its tokens are the ``ids`` in the order of
    ``offset``.  A null or empty text is one end id.  Every row is packed, also
    one with a null or repeated id.
    """
    spark = prepare(docs.sparkSession)
    scratch = Scratch(spark, "packing")
    model = spark.sparkContext.broadcast(model_json)  # one file, a few MB

    def pack(batches):
        import numpy as np
        from pyspark import TaskContext

        encode = encoder(model.value).encode_to_numpy
        kinds = [pa.int64(), pa.int32(), *[pa.int64()] * 4]
        free = TaskContext.get().partitionId() << 40  # the next unused bin
        rows, tokens, held = [], [], 0

        def placed():
            places = best_fit([r[3] for r in rows], capacity)
            columns = [*zip(*rows), [free + b for b, _ in places], [at for _, at in places]]
            columns = [pa.array(c, k) for c, k in zip(columns, kinds)]
            ends = np.cumsum([0, *(r[3] for r in rows)])
            ids, at = np.concatenate(tokens), 0
            while at < len(rows):
                to = max(at + 1, int(np.searchsorted(ends, ends[at] + BATCH_TOKENS, "right")) - 1)
                part = pa.ListArray.from_arrays(
                    pa.array(ends[at : to + 1] - ends[at], pa.int32()), pa.array(ids[ends[at] : ends[to]])
                )
                yield pa.RecordBatch.from_arrays([*(c[at:to] for c in columns), part], [*names, "ids"])
                at = to

        for batch in batches:
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                ids = np.append(encode(text or "", allowed_special="all"), end_id).astype("i4")
                rows += [(doc_id, k, start, length) for k, (start, length) in enumerate(_pieces(len(ids), capacity))]
                tokens.append(ids)
                held += len(ids)
                if held >= HELD_TOKENS:
                    yield from placed()
                    free += len(rows)  # no more bins than pieces
                    rows, tokens, held = [], [], 0
        if rows:
            yield from placed()

    names = ["doc_id", "piece", "start", "length", "bin", "at"]
    packed = scratch.keep(
        docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(
            pack, "doc_id long, piece int, start long, length long, bin long, at long, ids array<int>"
        ),
        "pieces",
    )

    # Rounds over the bins with room.  A bin is named by what it was first; the
    # moves of a round say into which bin it went, and how far from its start.
    bins = packed.groupBy("bin").agg(F.sum("length").alias("size")).where(F.col("size") < capacity)
    bins = scratch.keep(bins.withColumn("grp", F.shiftright("bin", 40)), "bins-0")
    moves: list[DataFrame] = []

    def merge(key, table):
        import numpy as np
        import pandas as pd

        table = table.sort_values(["size", "bin"], ignore_index=True)
        places = best_fit(table["size"].tolist(), capacity)
        place, at = np.array(places, dtype="i8").reshape(-1, 2).T
        into = pd.Series(table["bin"]).groupby(place).transform("min")
        filled = table["size"].groupby(place).transform("sum")
        return pd.DataFrame({"bin": table["bin"], "into": into, "shift": at, "filled": filled, "grp": key[0]})

    groups, half_empty = bins.agg(F.max("grp"), F.count_if(2 * F.col("size") <= capacity)).first()
    groups = 0 if groups is None else groups + 1
    emptiest = F.row_number().over(Window.partitionBy("grp").orderBy("size", "bin"))
    while groups > 0:
        groups = -(-groups // FAN_IN) if groups > 1 else 0
        merged = (
            bins.withColumn("grp", F.expr(f"grp div {FAN_IN}"))
            .withColumn("nth", emptiest)
            .where(F.col("nth") <= 2 * half_empty)
            .groupBy("grp")
            .applyInPandas(merge, "bin long, into long, shift long, filled long, grp long")
        )
        merged = scratch.keep(merged, f"moves-{len(moves)}")
        moves.append(merged)
        bins = merged.where((F.col("bin") == F.col("into")) & (F.col("filled") < capacity)).select(
            "bin", F.col("filled").alias("size"), "grp"
        )

    # Follow every bin to its last place, newest round first, so that each join
    # meets only the few bins of one round.
    final = None
    for merged in reversed(moves):
        step = merged.select("bin", "into", "shift")
        if final is not None:
            after = final.select(F.col("bin").alias("into"), F.col("into").alias("last"), F.col("shift").alias("more"))
            step = step.join(after, "into", "left").select(
                "bin",
                F.coalesce("last", "into").alias("into"),
                (F.col("shift") + F.coalesce("more", F.lit(0))).alias("shift"),
            )
        final = step
    columns = ["doc_id", "piece", "start", "length", "ids"]
    if final is None:
        return packed.select(*columns, F.col("bin").alias("sequence_id"), F.col("at").alias("offset"))
    # Two bins join only if one is at most half full, and a packing leaves at
    # most one such bin: the moved ones are a few per task, so they are broadcast.
    moved = final.where((F.col("bin") != F.col("into")) | (F.col("shift") != 0))
    return packed.join(F.broadcast(moved), "bin", "left").select(
        *columns,
        F.coalesce("into", "bin").alias("sequence_id"),
        (F.col("at") + F.coalesce("shift", F.lit(0))).alias("offset"),
    )


def ids_crc32(ids: pa.Array) -> pa.Array:
    """CRC-32 of every list of ids, as unsigned little-endian 32-bit numbers."""
    ends = ids.offsets.to_numpy()
    data = memoryview(ids.values.to_numpy().astype("<u4")).cast("B")
    return pa.array([zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(ends[:-1], ends[1:])], pa.int64())


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the pieces of the ``documents`` table lie in training sequences,
    with a digest of their tokens."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    digest = F.arrow_udf(ids_crc32, "long")("ids").alias("ids_crc32")
    return pack_documents(docs, tokenizer_file()).select(
        "doc_id", "piece", "start", "length", digest, "sequence_id", "offset"
    )
