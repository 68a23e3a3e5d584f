"""Byte-level BPE encoding and decoding by a prefix-sharing trie.

The encoding of a word is fixed by one number per prefix: the last token of
that prefix's own encoding.  A token ``t`` is last exactly when it ends the
prefix and the last token before it is compatible with ``t``: no merge would
have crossed the border between them.  So the distinct words of a batch form a
trie, visited depth first, in which each node needs one state, and words with
a common prefix share its states.

Texts are cut into words where the tokenizer itself always cuts; a document is
then a sequence of look-ups, and no data moves between executors.
"""

from __future__ import annotations

import gc
import json
import os
import struct
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import prepare, read_table

# Encoded chunks that a worker keeps between batches; only memory depends on it.
CACHE_CHUNKS = 400_000

# The white space of the tokenizer's patterns, and its word pattern.
_WS = "\\t-\\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WORDS = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
    rf"| ?[^{_WS}\p{{L}}\p{{N}}]+|[{_WS}]+(?![^{_WS}])|[{_WS}]+"
)
_NEVER = 1 << 60


def _byte_of_letter() -> dict[str, int]:
    """Vocabulary files write each byte as a printable letter: itself if it is
    printable, else the next free letter from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


def _pack(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class ByteBpe:
    """Encoder and decoder for a byte-level BPE file of the tokenizers library."""

    def __init__(self, model_json: str):
        import re

        import regex

        spec = json.loads(model_json)
        pre, model = spec["pre_tokenizer"] or {}, spec["model"]
        if pre.get("type") != "ByteLevel" or pre.get("add_prefix_space") or spec["normalizer"]:
            raise ValueError("not a plain byte-level BPE file")
        letters = _byte_of_letter()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ids = {
            bytes(letters[c] for c in token): i
            for token, i in model["vocab"].items()
            if token not in self.special
        }
        self.token_bytes = {i: b for b, i in ids.items()} | {i: s.encode() for s, i in self.special.items()}

        # rank[t]: when t is formed (-1: a single byte); parts[t]: from what.
        self.rank = {i: -1 for b, i in ids.items() if len(b) == 1}
        self.parts: dict[int, tuple[int, int]] = {}
        self.merge: dict[tuple[int, int], int] = {}
        for when, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            a, b = (ids[bytes(letters[c] for c in x)] for x in (left, right))
            whole = ids[self.token_bytes[a] + self.token_bytes[b]]
            if whole in self.parts:
                raise ValueError("a token is formed by two merges")
            self.merge[a, b], self.parts[whole], self.rank[whole] = when, (a, b), when
        # Every beginning of a token, with the token's id if it is one itself;
        # a token that its own bytes do not encode to can never be last.
        self.tokens: dict[bytes, int] = {b"": -1}
        for token, i in ids.items():
            for cut in range(1, len(token)):
                self.tokens.setdefault(token[:cut], -1)
            if i in self.rank and (i not in self.parts or self._compatible(*self.parts[i], self.rank[i])):
                self.tokens[token] = i
        self.steps: dict[bytes, tuple[bytes, list[tuple[int, int]]]] = {}
        self.compatible: dict[tuple[int, int], bool] = {}

        self.pattern = _WORDS
        self._words = regex.compile(_WORDS)
        self._specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self._run = re.compile(f"[{_WS}] | [{_WS}]")
        self._lone = re.compile(f"(?<=[^{_WS}]) (?=[^{_WS}])")
        self.spaced: dict[str, bytes] = {}

    def _compatible(self, a: int, b: int, until: int = _NEVER) -> bool:
        """Whether tokens a, b can stand side by side, up to merge ``until``.

        Walks back in time over the pieces x, y that met at the border, from
        the last formed to the first.  x and y would have merged if their
        merge came before each was taken up by its neighbour on the far side;
        of equal merges, the leftmost comes first.
        """
        x, y, x_until, y_until = a, b, until, until
        while True:
            when = self.merge.get((x, y), _NEVER)
            if when < x_until and when <= y_until:
                return False
            if self.rank[x] > self.rank[y]:
                x_until, x = self.rank[x], self.parts[x][1]
            elif self.rank[y] >= 0:
                y_until, y = self.rank[y], self.parts[y][0]
            else:
                return True

    def _step(self, seen: bytes) -> tuple[bytes, list[tuple[int, int]]]:
        """The longest ending of ``seen`` that begins a token, and the length
        and id of every token that ends it, longest first."""
        tokens, at = self.tokens, 0
        while seen[at:] not in tokens:
            at += 1
        rest = seen[at:]
        ends = [(len(rest) - i, tokens.get(rest[i:], -1)) for i in range(len(rest))]
        return rest, [x for x in ends if x[1] >= 0]

    def encode_words(self, words: set[bytes]) -> dict[bytes, list[int]]:
        """The ids of each word, by a depth-first visit of the words' trie.

        Sorted words are the leaves of the trie in that order.  Three stacks
        hold the states on the path to the current node: the last token, where
        it starts, and the longest ending that may still grow into a token.
        """
        steps, compatible = self.steps, self.compatible
        for memo in (steps, compatible):
            if len(memo) > 500_000:
                memo.clear()
        out: dict[bytes, list[int]] = {}
        last, start, grows, before = [-1], [0], [b""], b""
        for word in sorted(words):
            shared = 0
            for x, y in zip(before, word):
                if x != y:
                    break
                shared += 1
            del last[shared + 1 :], start[shared + 1 :], grows[shared + 1 :]
            rest = grows[-1]
            for end in range(shared + 1, len(word) + 1):
                seen = rest + word[end - 1 : end]
                if (step := steps.get(seen)) is None:
                    step = steps[seen] = self._step(seen)
                rest, found = step
                for size, token in found:
                    if size == end:
                        break
                    pair = (last[end - size], token)
                    if (fits := compatible.get(pair)) is None:
                        fits = compatible[pair] = self._compatible(*pair)
                    if fits:
                        break
                last.append(token)
                start.append(end - size)
                grows.append(rest)
            ids, end = [], len(word)
            while end:
                ids.append(last[end])
                end = start[end]
            ids.reverse()
            out[word] = ids
            before = word
        return out

    def _learn(self, chunks: set[str]) -> None:
        """Encode chunks, each as it stands after a space, into the cache."""
        if len(self.spaced) > CACHE_CHUNKS:
            self.spaced = {c: self.spaced[c] for c in chunks if c in self.spaced}
        words = {
            c: [(" " + c).encode()] if c.isalpha() else self._bytes(" " + c)
            for c in chunks - self.spaced.keys()
        }
        ids = self.encode_words({w for ws in words.values() for w in ws})
        packed = {w: _pack(i) for w, i in ids.items()}
        for chunk, ws in words.items():
            self.spaced[chunk] = packed[ws[0]] if len(ws) == 1 else b"".join([packed[w] for w in ws])

    def _bytes(self, text: str) -> list[bytes]:
        return [w.encode() for w in self._words.findall(text)]

    def _cut(self, text: str) -> list[str]:
        """Pieces between single spaces, where the tokenizer always cuts."""
        return self._lone.split(text) if self._run.search(text) else text.split(" ")

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers.

        Encoding makes many small objects and no cycles, so the collector, which
        would walk the caches again and again, rests meanwhile.
        """
        resting = gc.isenabled()
        gc.disable()
        try:
            return self._encode(texts)
        finally:
            if resting:
                gc.enable()

    def _encode(self, texts: list[str]) -> list[bytes]:
        parts: list[list] = []
        for text in texts:
            if self._specials and any(s in text for s in self.special):
                parts.append([self.special[p] if p in self.special else self._cut(p) for p in self._specials.split(text)])
            else:
                parts.append([self._cut(text)])
        self._learn({c for ps in parts for p in ps if not isinstance(p, int) for c in p[1:]})
        firsts = {w for ps in parts for p in ps if not isinstance(p, int) for w in self._bytes(p[0])}
        ids = {w: _pack(i) for w, i in self.encode_words(firsts).items()}
        get, out = self.spaced.__getitem__, []
        for ps in parts:
            packed = []
            for p in ps:
                if isinstance(p, int):
                    packed.append(_pack([p]))
                else:
                    packed += [ids[w] for w in self._bytes(p[0])]
                    packed += map(get, p[1:])
            out.append(b"".join(packed))
        return out

    def decode(self, ids) -> str:
        """The text of ids; bytes that are no UTF-8 become replacement marks."""
        return b"".join(map(self.token_bytes.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def load(model_json: str) -> ByteBpe:
    """One encoder per worker process and file, kept with its caches."""
    return ByteBpe(model_json)


def tokenizer_file(path: str | None = None) -> str:
    """The text of a tokenizer file; default: byte_bpe_50k.json in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def encode_texts(docs: DataFrame, model_json: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) of every row of ``docs``.

    Ids equal those of the tokenizers library without added special tokens;
    the file's special tokens are recognised inside texts.  A null text counts
    as empty and has no ids; rows are encoded one by one, whatever their id.
    """
    spark = prepare(docs.sparkSession)
    model = spark.sparkContext.broadcast(model_json)  # one file, a few MB

    def run(batches):
        import numpy as np
        import pyarrow as pa

        bpe = load(model.value)
        for batch in batches:
            packed = bpe.encode([t or "" for t in batch.column(1).to_pylist()])
            ends = np.cumsum([0, *(len(p) // 4 for p in packed)], dtype="i4")
            ids = pa.array(np.frombuffer(b"".join(packed), "<u4").astype("i4"))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(ends), ids)], ["doc_id", "ids"]
            )

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), text_col).mapInArrow(
        run, "doc_id long, ids array<int>"
    )


def decode_ids(encoded: DataFrame, model_json: str) -> DataFrame:
    """Add the ``text`` of each row's ``ids``; null ids give an empty text."""
    model = prepare(encoded.sparkSession).sparkContext.broadcast(model_json)

    def run(batches):
        import pyarrow as pa

        bpe = load(model.value)
        for batch in batches:
            texts = [bpe.decode(ids or ()) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")


def encode_and_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of the ids and of the decoded text of every document."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    model_json = tokenizer_file()
    return decode_ids(encode_texts(docs, model_json), model_json).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
