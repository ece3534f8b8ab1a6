"""Toxicity scores from a factorization machine over hashed parts of words.

Every distinct word of a text is known by its parts: the whole word and all runs of a few
bytes at its start, inside it and at its end, which inflected and compound forms share.
Parts are hashed into a fixed number of buckets, each with a weight and a short vector; a
word's weight and vector are the scaled sums of those of its parts.  The products of the
vectors score pairs of words that occur together, such as an insult and the group it names,
which additive weights cannot separate from either word alone.  No part is left out
beforehand: penalties keep the values of those that tell nothing near zero.
"""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.arrow import add_columns
from riskloom.llm.words import plain_words

#: Labelled documents of each class that the fit uses at most, taken by hash of their id.
ROWS_PER_CLASS = 20_000
#: Word parts are hashed into two to this power buckets.
BUCKET_BITS = 18
#: Bytes of the runs that are parts of a word; a space marks its start and its end.
PART_BYTES = (4, 5, 6, 7)
FACTORS = 4
#: Texts per step of the fit, and the least number of steps and of passes over the texts.
STEP_TEXTS, STEPS, PASSES = 256, 150, 4
#: Words whose parts are held in memory at once.
WORDS_AT_ONCE = 100_000


def word_parts(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every part of ``words``, and the number of the word it belongs to."""
    text = np.frombuffer(b" " + b" ".join(words) + b" ", "uint8").astype("uint32")
    word = np.cumsum(text == 32, dtype="int32") - 1
    codes, owners = [np.fromiter(map(crc32, words), "uint32", len(words))], [np.arange(len(words), dtype="int32")]
    run = text
    for n in range(2, max(PART_BYTES) + 1):
        run = run[:-1] * np.uint32(0x01000193) + text[n - 1:]
        if n in PART_BYTES:
            inside = np.flatnonzero(word[:len(run)] == word[n - 2:n - 2 + len(run)])
            codes.append(run[inside] + np.uint32(n))
            owners.append(word[inside])
    buckets = (np.concatenate(codes) * np.uint32(2654435769)) >> np.uint32(32 - BUCKET_BITS)
    return buckets.astype("int32"), np.concatenate(owners)


def _numbered(texts: list[list[bytes]]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """All distinct words, and for each word of each text the number of the text and of the word."""
    number: dict[bytes, int] = {}
    columns = np.array([number.setdefault(w, len(number)) for text in texts for w in text], "int64")
    return list(number), np.repeat(np.arange(len(texts)), [len(t) for t in texts]), columns


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class ToxicityModel:
    """The intercept and, per bucket, a weight (first row) and a vector (other rows)."""

    values: np.ndarray
    bias: float

    def word_values(self, buckets: np.ndarray, owners: np.ndarray, n: int) -> np.ndarray:
        """Weight and vector of ``n`` words from their parts."""
        scale = np.sqrt(np.bincount(owners, minlength=n))
        return np.stack([np.bincount(owners, row[buckets], n) / scale for row in self.values])

    def margins(self, words: np.ndarray, rows: np.ndarray, columns: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Log odds of ``n`` texts, of which ``rows[i]`` holds word ``columns[i]``, and the sums of their words' values."""
        sums = np.stack([np.bincount(rows, row[columns], n) for row in words])
        squares = np.bincount(rows, (words[1:] ** 2).sum(0)[columns], n)
        held = np.maximum(np.bincount(rows, minlength=n), 1)
        return self.bias + sums[0] + 0.5 * ((sums[1:] ** 2).sum(0) - squares) / held, sums

    def scores(self, texts: list[list[bytes]]) -> np.ndarray:
        """Probabilities that texts, given as their distinct words, are toxic."""
        words, rows, columns = _numbered(texts)
        values = [self.word_values(*word_parts(some), len(some)) for some in (
            words[i:i + WORDS_AT_ONCE] for i in range(0, len(words), WORDS_AT_ONCE))]
        return _sigmoid(self.margins(np.concatenate([np.zeros((len(self.values), 0)), *values], 1), rows, columns, len(texts))[0])


def fit_machine(texts: list[bytes], toxic: np.ndarray, weight: np.ndarray) -> ToxicityModel:
    """Fit on texts, given as their distinct words joined by spaces, by AdaGrad on the weighted log loss.

    Weights shrink by a fixed amount in each step (L1), vectors by a fixed share.
    """
    n, rng = len(texts), np.random.default_rng(42)
    share = float(np.clip((weight * toxic).sum() / max(weight.sum(), 1e-9), 1e-3, 1 - 1e-3))
    model = ToxicityModel(np.zeros((1 + FACTORS, 1 << BUCKET_BITS)), float(np.log(share / (1 - share))))
    if not 0 < toxic.sum() < n:
        return model
    model.values[1:] = rng.normal(0, 0.1, (FACTORS, 1 << BUCKET_BITS))
    weight = weight / weight.mean()
    # Large first sums keep words that were seen once or twice from moving far.
    squares, bias_squares = np.full_like(model.values, 1e-4), 1e-4
    groups = np.array_split(rng.permutation(n), max(1, round(n / STEP_TEXTS)))
    for step in range(max(STEPS, PASSES * len(groups))):
        group = groups[step % len(groups)]
        words, rows, columns = _numbered([texts[i].split() for i in group])
        if not words:
            continue
        buckets, owners = word_parts(words)
        values = model.word_values(buckets, owners, len(words))
        margins, sums = model.margins(values, rows, columns, len(group))
        error = weight[group] * (_sigmoid(margins) - toxic[group]) / len(group)
        pull = (error / np.maximum(np.bincount(rows, minlength=len(group)), 1))[rows]
        scale = np.sqrt(np.bincount(owners, minlength=len(words)))
        for f, value in enumerate(model.values):
            slope = pull * (sums[f][rows] - values[f][columns]) if f else error[rows]
            slope = np.bincount(buckets, (np.bincount(columns, slope, len(words)) / scale)[owners], len(value))
            if f:
                value *= 0.99
            squares[f] += slope ** 2
            rate = 0.3 / np.sqrt(squares[f])
            value -= rate * slope
            if not f:
                value[:] = np.sign(value) * np.maximum(np.abs(value) - 1e-3 * rate, 0)
        bias_squares += error.sum() ** 2
        model.bias -= 0.3 * error.sum() / np.sqrt(bias_squares)
    return model


def _distinct_words(text: bytes | None) -> list[bytes]:
    return sorted(set(plain_words(text or b"")))


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", rows_per_class: int = ROWS_PER_CLASS) -> ToxicityModel:
    """Fit on labelled documents, at most ``rows_per_class`` of each class.

    Rows with a null id or label teach nothing; a document labelled both ways counts
    as toxic.  The classes keep their true shares whatever part of them is used.
    Without two classes the score is the share of toxic labels (a half without labels).
    """
    labels = (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
              .groupBy(F.col(id_col).alias("_id")).agg(F.max(F.col(label_col).cast("int")).alias("_toxic")))
    totals = {r["_toxic"]: r["count"] for r in labels.groupBy("_toxic").count().collect()}
    chosen = None
    for kind in totals:
        some = labels.where(F.col("_toxic") == kind).orderBy(F.xxhash64("_id"), "_id").limit(rows_per_class)
        chosen = some if chosen is None else chosen.unionByName(some)
    if chosen is None:
        return fit_machine([], np.zeros(0), np.zeros(0))
    # The chosen labels are at most two times rows_per_class small rows.
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).join(F.broadcast(chosen), "_id")
    words = add_columns(rows, "_text", "words binary", lambda: lambda texts: [(b" ".join(_distinct_words(t)),) for t in texts],
                        ["_id", "_toxic"], as_bytes=True)

    def fit(batches):
        texts, toxic = [], []
        for batch in batches:
            texts += batch.column("words").to_pylist()
            toxic += batch.column("_toxic").to_pylist()
        toxic = np.array(toxic, "float64")
        used = {kind: (toxic == kind).sum() for kind in totals}
        model = fit_machine(texts, toxic, np.array([totals[t] / used[t] for t in toxic]))
        yield pa.RecordBatch.from_pydict({"weights": [model.values.tobytes()], "bias": [model.bias]})

    # One task fits on this bounded sample, so the driver holds the model alone and none of the texts.
    fitted = (words.repartition(1).sortWithinPartitions("_id", "_toxic", "words")
              .mapInArrow(fit, "weights binary, bias double").first())
    return ToxicityModel(np.frombuffer(fitted["weights"]).reshape(1 + FACTORS, -1), fitted["bias"])


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text",
                   keep: list[str] | None = None) -> DataFrame:
    """``docs`` (or its columns ``keep``) with ``score``: the probability that a whole text is toxic.

    Null and empty texts score like a text without known words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        model = shared.value
        return lambda texts: [(s,) for s in model.scores([_distinct_words(t) for t in texts]).tolist()]

    return add_columns(docs, text_col, "score double", make, keep, as_bytes=True)


def held_out(id_col: str = "doc_id") -> F.Column:
    """A fixed fifth of all documents, by id, whose labels no fit may see."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, learned from the labels outside the held-out fifth."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = fit_toxicity(docs, labels.where(~held_out()))
    return score_toxicity(docs, model, keep=["doc_id"]).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
