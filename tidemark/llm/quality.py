"""Text quality by positive-unlabelled learning.

Trusted good texts are positives; the corpus itself is unlabelled, a mixture of
good and bad.  With the share of good texts estimated from the labels, the risk
on the unseen bad texts is what remains of the unlabelled risk after taking off
the positives' part.  That remainder is kept from going below zero, where a
flexible model would only be fitting its sample.  The logistic loss makes the
output an estimate of the probability that a text is good.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import prepare, read_table
from tidemark.llm.language_id import fold_of

# Texts that the model is fitted on: the only sample taken.
POSITIVES, UNLABELLED = 8_000, 16_000
# Least score of a good text.
THRESHOLD = 0.3

_CLASSES = 9  # other letters, a-z, A-Z, digits, space, newline, "." and ",", "|", other signs


def features(texts):
    """One row of numbers per text: how often each kind of byte follows each
    other kind, how often words repeat near by, and the text's length."""
    import numpy as np

    from tidemark.llm import rolling

    kinds = np.full(256, 8, "i8")
    kinds[128:], kinds[ord("|")] = 0, 7
    for kind, letters in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\n\r", b".,"), 1):
        kinds[list(letters)] = kind
    data, begins = rolling.text_bytes(texts)
    n, size = len(texts), np.diff(begins)
    doc = np.repeat(np.arange(n), size)
    kind = kinds[data]
    same = doc[1:] == doc[:-1]
    pairs = (doc[1:] * _CLASSES + kind[:-1]) * _CLASSES + kind[1:]
    pairs = np.bincount(pairs[same], minlength=n * _CLASSES**2).reshape(n, -1)
    words, start, end, first = rolling.words(texts, fold=True)
    count, owner = np.diff(first), np.repeat(np.arange(n), np.diff(first))
    columns = [np.log1p(size), np.log1p(count), np.bincount(owner, end - start, n) / np.maximum(count, 1) / 10]
    for back in (1, 2, 3):
        again = (words[back:] == words[:-back]) & (owner[back:] == owner[:-back])
        columns.append(np.sqrt(np.bincount(owner[back:][again], minlength=n) / np.maximum(count, 1)))
    distinct = np.unique(rolling.joint(owner, words.view("i8")), return_index=True)[1] if len(words) else []
    columns.append(np.bincount(owner[distinct], minlength=n) / np.maximum(count, 1) if len(words) else np.zeros(n))
    return np.column_stack([np.sqrt(pairs / np.maximum(size, 1)[:, None]), *columns]).astype("f4")


@dataclass
class Scorer:
    """A network with one hidden layer over standardised features."""

    mean: object
    scale: object
    weights: list

    def hidden(self, rows):
        import numpy as np

        w, b, _, _ = self.weights
        return np.tanh((rows - self.mean) / self.scale @ w + b)

    def score(self, rows):
        import numpy as np

        _, _, v, c = self.weights
        return 1 / (1 + np.exp(-np.clip(self.hidden(rows) @ v + c, -30, 30)))


def fit(positive, unlabelled, prior: float, width: int = 24, steps: int = 600, rate: float = 0.01) -> Scorer:
    """Minimise the non-negative risk by gradient descent with momentum.

    While the estimated risk on bad texts is negative, a step goes the other
    way and undoes the over-fitting.
    """
    import numpy as np

    rows = np.concatenate([positive, unlabelled]).astype("f8")
    n, rng = len(positive), np.random.default_rng(5)
    mean, scale = unlabelled.mean(0, dtype="f8"), unlabelled.std(0, dtype="f8") + 1e-3
    weights = [rng.normal(size=(rows.shape[1], width)) / 9, np.zeros(width), rng.normal(size=width) / 5, np.zeros(())]
    model = Scorer(mean, scale, weights)
    first, second = ([np.zeros_like(w) for w in weights] for _ in range(2))
    inputs = (rows - mean) / scale
    for step in range(1, steps + 1):
        hidden = model.hidden(rows)
        out = np.clip(hidden @ weights[2] + weights[3], -30, 30)
        good = 1 / (1 + np.exp(-out))
        loss = np.logaddexp(0, out)  # of calling a text bad wrongly: -log(1 - good)
        slope = np.zeros(len(rows))
        if loss[n:].mean() >= prior * loss[:n].mean():
            slope[:n] = -prior / n
            slope[n:] = good[n:] / (len(rows) - n)
        else:
            slope[:n] = prior * good[:n] / n
            slope[n:] = -good[n:] / (len(rows) - n)
        back = slope[:, None] * weights[2] * (1 - hidden**2)
        slopes = [inputs.T @ back + 1e-4 * weights[0], back.sum(0), hidden.T @ slope, slope.sum()]
        for k, g in enumerate(slopes):
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.999 * second[k] + 0.001 * g**2
            move = first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
            weights[k] = weights[k] - rate * move
    return model


def train(docs: DataFrame, labels: DataFrame) -> Scorer | None:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, quality).

    Fits on at most ``POSITIVES`` good and ``UNLABELLED`` other texts, chosen by
    a hash of their ids.  Null labels, ids and texts without label are no
    evidence; without any good or any bad label there is no model.
    """
    import numpy as np

    prepare(docs.sparkSession)
    known = labels.where("quality is not null and doc_id is not null").select("doc_id", "quality")
    known = known.join(docs.select("doc_id"), "doc_id", "left_semi")
    prior = known.agg(F.avg(F.col("quality").cast("double"))).first()[0]
    if prior is None or not 0 < prior < 1:
        return None
    order = F.xxhash64("doc_id")
    good = known.where("quality = 1").select("doc_id").distinct().orderBy(order, "doc_id").limit(POSITIVES)
    mixed = docs.where("doc_id is not null").select("doc_id").distinct().orderBy(order, "doc_id").limit(UNLABELLED)
    chosen = good.withColumn("good", F.lit(1)).union(mixed.withColumn("good", F.lit(0)))

    def run(batches):
        import pyarrow as pa

        for batch in batches:
            rows = features(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(list(rows), pa.list_(pa.float32()))], ["good", "row"])

    sample = docs.join(F.broadcast(chosen), "doc_id").select("good", "text")
    table = sample.mapInArrow(run, "good int, row array<float>").toArrow()
    rows = np.stack(table["row"].to_numpy()) if len(table) else np.zeros((0, 1))
    is_good = table["good"].to_numpy() == 1
    return fit(rows[is_good], rows[~is_good], prior)


def score(docs: DataFrame, model: Scorer | None, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1: good) of every row.

    Only the text counts; null counts as empty.  Without a model every text
    scores 0.5.
    """
    shared = prepare(docs.sparkSession).sparkContext.broadcast(model)  # a few KB

    def run(batches):
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            rows = features(batch.column(1))
            found = shared.value.score(rows) if shared.value else np.full(len(rows), 0.5)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.astype("f8"))], ["doc_id", "score"])

    scored = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document; labels of a fifth are held out."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    labels = read_table(spark, data_dir, "labels", "doc_id", "quality")
    held_out = F.coalesce(fold_of("doc_id", 5) == 0, F.lit(False))
    scored = score(docs, train(docs.where(~held_out), labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")
