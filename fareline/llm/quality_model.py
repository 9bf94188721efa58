"""Quality rules: fixed text statistics and a trained classifier.

The classifier is a logistic regression over hashed word and character
n-grams.  It is fitted on a bounded sample of labelled documents, calibrated
on held-out ones, and scores whole texts in Arrow batches.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StructType

from fareline.llm.text import map_batches, staged, utf8

BUCKETS = 1 << 17  # hash buckets of each of the two feature families
CHAR_GRAMS = (3, 4, 5)
MIX = np.uint64(0x9E3779B97F4A7C15)

# Feature vectors are stored as plain structs and read as vectors, without a Python step.
VECTORS = StructType().add("label", DoubleType()).add("held", BooleanType()).add("features", VectorUDT())
SLICES = 4  # each sends one gradient per training step

SYMBOLS = b"#*$%&|<>"
NOT_COUNTED = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))  # white space and UTF-8 continuation bytes
REPEAT_WINDOW = 8


@dataclass(frozen=True)
class QualityRules:
    """Thresholds: a document fails below min_words, above max_repeat_percent
    repeated words, or below min_quality calibrated probability of quality."""

    min_words: int = 20
    max_repeat_percent: int = 30
    min_quality: float = 0.5


def word_codes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(zlib.crc32, words), np.uint64, len(words))


def word_features(codes: np.ndarray) -> np.ndarray:
    """Hash buckets of the words and of the pairs of neighbouring words."""
    two = codes[:-1] * np.uint64(0x100000001B3) + codes[1:]
    return (np.concatenate([codes, two]) * MIX >> np.uint64(47)).astype(np.int64)


def char_features(text: bytes) -> np.ndarray:
    """Hash buckets of the character n-grams."""
    codes = np.frombuffer(text.decode("utf-8", "replace").encode("utf-32-le"), np.uint32).astype(np.uint64)
    grams, found = codes, []
    for n in range(2, max(CHAR_GRAMS) + 1):
        if len(codes) < n:
            break
        grams = grams[:-1] * np.uint64(0x100000001B3) + codes[n - 1:]
        if n in CHAR_GRAMS:
            found.append((grams * MIX >> np.uint64(47)).astype(np.int64))
    return np.concatenate([np.zeros(0, np.int64), *found])


def features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Sparse feature vector: each family's n-gram frequencies."""
    at, value = [], []
    for family, found in enumerate((word_features(word_codes(text.split())), char_features(text))):
        bucket, count = np.unique(found, return_counts=True)
        at.append(bucket + family * BUCKETS)
        value.append(count / max(1, len(found)))
    return np.concatenate(at), np.concatenate(value)


def score(text: bytes, codes: np.ndarray, weights: np.ndarray) -> float:
    """Weighted sum of the frequencies, without building the vector."""
    total = 0.0
    for family, found in enumerate((word_features(codes), char_features(text))):
        if len(found):
            total += float(weights[family * BUCKETS:][found].mean())
    return total


def may_repeat(codes: np.ndarray, window: int) -> bool:
    """False only if all windows differ: equal windows have equal hashes."""
    size = 1
    while size < window:
        step = min(size, window - size)
        codes = codes[:-step] * MIX + (codes[step:] ^ codes[step:] >> np.uint64(29))
        size += step
    codes = np.sort(codes)
    return bool((codes[1:] == codes[:-1]).any())


def repeated_words(words: list[bytes], codes: np.ndarray, window: int = REPEAT_WINDOW) -> int:
    """Words that lie in a window of words found at least twice in the text."""
    if len(words) <= window or not may_repeat(codes, window):
        return 0
    number: dict[bytes, int] = {}
    ranks = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words))
    size = 1
    # Ranks of ever longer runs, from pairs of shorter ones: exact, no hashing.
    while size < window:
        step = min(size, window - size)
        pair = ranks[:-step] * (int(ranks.max()) + 1) + ranks[step:]
        values, ranks, count = np.unique(pair, return_inverse=True, return_counts=True)
        size += step
        if len(values) == len(pair):
            return 0
    cover = np.zeros(len(words) + 1, np.int64)
    start = np.flatnonzero(count[ranks] > 1)
    cover[start] += 1
    np.subtract.at(cover, start + window, 1)
    return int((np.cumsum(cover[:-1]) > 0).sum())


def statistics(text: bytes, words: list[bytes], codes: np.ndarray) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words."""
    chars = len(text.translate(None, NOT_COUNTED))
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(words), chars, symbols, len(lines) - len(set(lines)), repeated_words(words, codes)


class QualityModel(NamedTuple):
    """Weights of both feature families; slope and offset turn a score into a probability."""

    weights: np.ndarray
    slope: float
    offset: float

    def probability(self, value: float) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * value + self.offset, -50, 50))))


def calibrate(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Platt scaling: fit probability = sigmoid(slope * score + offset) by Newton steps."""
    good, bad = labels.sum(), (1 - labels).sum()
    target = np.where(labels == 1, (good + 1) / (good + 2), 1 / (bad + 2))
    scale = scores.std() or 1.0
    x = np.stack([(scores - scores.mean()) / scale, np.ones(len(scores))], 1)
    fit = np.array([1.0, np.log((good + 1) / (bad + 1))])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ fit, -50, 50)))
        hessian = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, x.T @ (target - p))
        fit += np.clip(step, -2, 2)
    return fit[0] / scale, fit[1] - fit[0] * scores.mean() / scale


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = 4000) -> QualityModel | None:
    """Fit the classifier on labelled documents.

    ``labels`` has doc_id and quality (0 or 1; others are ignored).  Training
    uses about ``sample`` labelled documents, half of each class, chosen by
    hash; a fifth of them is held out for calibration.  Probabilities are
    corrected for the classes' true shares, so they mean the same for any
    ``sample``.  None if a class has no documents.
    """
    known = labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(
        F.max("quality").alias("quality"))
    sizes = {r["quality"]: r["count"] for r in known.groupBy("quality").count().collect()}
    if len(sizes) < 2:
        return None
    spread = (F.xxhash64("doc_id", F.lit("sample")) / F.lit(2.0**64)) + 0.5
    drawn = [min(1.0, sample / 2 / sizes[quality]) for quality in (0, 1)]
    share = F.when(F.col("quality") == 1, drawn[1]).otherwise(drawn[0])
    chosen = F.broadcast(known.where(spread < share))  # about ``sample`` rows of two numbers
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(chosen, "doc_id")

    def vectors(batches):
        for batch in batches:
            at, value = zip(*map(features, utf8(batch, "text"))) if len(batch) else ((), ())
            sparse = pa.StructArray.from_arrays(
                [pa.array([0] * len(batch), pa.int8()), pa.array([2 * BUCKETS] * len(batch), pa.int32()),
                 pa.array(at, pa.list_(pa.int32())), pa.array(value, pa.list_(pa.float64()))],
                names=["type", "size", "indices", "values"])
            held = [zlib.crc32(str(i).encode()) % 5 == 0 for i in batch.column("doc_id").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("quality").cast(pa.float64()), pa.array(held, pa.bool_()), sparse],
                                             names=["label", "held", "features"])

    # The sample is bounded, so a few slices hold it at any size of the input.
    stored = "struct<type: tinyint, size: int, indices: array<int>, values: array<double>>"
    found = staged(map_batches(texts, vectors, f"label double, held boolean, features {stored}").repartition(SLICES),
                   "features", VECTORS)
    classes = {(r.label, r.held) for r in found.select("label", "held").distinct().collect()}
    train = found.where("not held") if {(0.0, False), (1.0, False)} <= classes else found
    test = found.where("held") if {(0.0, True), (1.0, True)} <= classes else found
    fitted = LogisticRegression(maxIter=30, regParam=0.01).fit(train.coalesce(SLICES))
    margin = F.element_at(vector_to_array("rawPrediction"), 2)
    pairs = fitted.transform(test).select("label", margin.alias("margin")).collect()  # a fifth of the bounded sample
    slope, offset = calibrate(np.array([p.margin for p in pairs]), np.array([p.label for p in pairs]))
    return QualityModel(fitted.coefficients.toArray().astype(np.float32), slope,
                        slope * fitted.intercept + offset + float(np.log(drawn[0] / drawn[1])))


def judged(text: bytes, model: QualityModel | None, rules: QualityRules) -> tuple:
    """The statistics, whether a fixed rule failed, the probability and the verdict."""
    words = text.split()
    codes = word_codes(words)
    stats = statistics(text, words, codes)
    failed = stats[0] < rules.min_words or 100 * stats[4] > rules.max_repeat_percent * stats[0]
    quality = None if model is None else model.probability(score(text, codes, model.weights))
    return *stats, failed, quality, not failed and (quality is None or quality >= rules.min_quality)


def share(docs: DataFrame, model: QualityModel | None):
    """Broadcast the model's 2 * BUCKETS weights, as values that need no import to load."""
    return docs.sparkSession.sparkContext.broadcast(None if model is None else tuple(model))


def received(shared) -> QualityModel | None:
    return None if shared.value is None else QualityModel(*shared.value)


def assess_quality(docs: DataFrame, model: QualityModel | None, rules: QualityRules = QualityRules()) -> DataFrame:
    """Statistics, probability and verdict of every document, without a shuffle.

    NULL texts count as empty and fail.  Without a model only the fixed rules
    decide, and quality is NULL.  Repeated rows repeat; other columns are
    ignored.
    """
    source = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    shared = share(docs, model)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "quality", "kept"]
    types = [pa.int64()] * 5 + [pa.bool_(), pa.float64(), pa.bool_()]

    def assess(batches):
        model = received(shared)
        for batch in batches:
            rows = [judged(t, model, rules) for t in utf8(batch, "text")]
            columns = zip(*rows) if rows else [()] * len(names)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, types))], names=["doc_id", *names])

    kind = source.schema["doc_id"].dataType.simpleString()
    return map_batches(source, assess, f"doc_id {kind}, n_words long, word_chars long, n_symbols long, "
                       "n_dup_lines long, n_repeat_words long, base_failed boolean, quality double, kept boolean")


def keep_quality(docs: DataFrame, model: QualityModel | None, rules: QualityRules = QualityRules()) -> DataFrame:
    """The documents that pass, all columns unchanged, filtered where they are read."""
    shared = share(docs, model)

    def passing(batches):
        model = received(shared)
        for batch in batches:
            yield batch.filter(pa.array([judged(t, model, rules)[-1] for t in utf8(batch, "text")], pa.bool_()))

    return map_batches(docs, passing, docs.schema)
