"""Document quality from two views that teach each other.

One classifier sees the text itself, the other what is known about the document:
source, language, size and layout.  In each round both label the documents they are
surest about for the other one.  In the end their calibrated scores are combined.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from math import log1p
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

TEXT_FEATURES = 1024
METADATA_FEATURES = 72

_SOURCES, _LANGUAGES = 48, 16


def text_features(text: str | None) -> np.ndarray:
    """How often pairs of neighbouring bytes occur, hashed to a fixed number of
    places; square roots keep frequent pairs from ruling."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    pairs = (data[:-1] * 256 + data[1:]) * np.uint32(2654435761) >> np.uint32(22)
    return np.sqrt(np.bincount(pairs, minlength=TEXT_FEATURES) / max(1, len(pairs))).astype(np.float32)


def metadata_features(source: str | None, lang: str | None, text: str | None) -> np.ndarray:
    """Source and language, hashed, and the size and layout of the document."""
    row = np.zeros(METADATA_FEATURES, np.float32)
    row[crc32((source or "").encode()) % _SOURCES] = 1
    row[_SOURCES + crc32((lang or "").encode()) % _LANGUAGES] = 1
    size, lines = len(text or ""), (text or "").count("\n") + 1
    row[_SOURCES + _LANGUAGES:_SOURCES + _LANGUAGES + 3] = log1p(size) / 10, log1p(lines) / 5, log1p(size / lines) / 10
    return row


@dataclass
class Classifier:
    """Logistic regression on standardised features, with a calibration that maps
    its log-odds to those seen on held-out documents."""

    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return self.slope * (features @ self.weights + self.bias) + self.shift


def _probability(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))


def fit(features: np.ndarray, good: np.ndarray, steps: int = 200, penalty: float = 1e-3) -> Classifier:
    """Logistic regression by gradient steps with momentum."""
    mean, scale = features.mean(0), features.std(0) + 0.01
    # In the precision of the weights, or each product would convert all rows again.
    x = ((features - mean) / scale).astype(np.float64)
    # No step is longer than the curvature of the loss allows.
    vector = np.ones(x.shape[1])
    for _ in range(20):
        vector = x.T @ (x @ vector)
        vector /= np.linalg.norm(vector) + 1e-12
    rate = 1 / (0.25 * (np.linalg.norm(x @ vector) ** 2 / len(x) + 1) + penalty)
    weights, bias = np.zeros(x.shape[1]), 0.0
    last_weights, last_bias = weights, bias
    for step in range(steps):
        ahead = step / (step + 3)
        look, look_bias = weights + ahead * (weights - last_weights), bias + ahead * (bias - last_bias)
        error = _probability(x @ look + look_bias) - good
        last_weights, last_bias = weights, bias
        weights = look - rate * (x.T @ error / len(x) + penalty * look)
        bias = look_bias - rate * error.mean()
    return Classifier(weights / scale, float(bias - mean @ (weights / scale)))


def calibrate(classifier: Classifier, features: np.ndarray, good: np.ndarray) -> Classifier:
    """``classifier`` with its log-odds fitted to held-out documents."""
    outer = fit(classifier.log_odds(features)[:, None], good)
    return Classifier(classifier.weights, classifier.bias, float(outer.weights[0]), outer.bias)


@dataclass
class QualityModel:
    text: Classifier
    metadata: Classifier
    prior: float

    def score(self, text: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        """The chance that a document is good.  Each view adds what it says
        beyond the share of good documents."""
        return _probability(self.text.log_odds(text) + self.metadata.log_odds(metadata) - self.prior)


def _features(docs: pd.DataFrame) -> np.ndarray:
    """A row of text and metadata features for each of ``docs``."""
    rows = [np.concatenate([text_features(text), metadata_features(source, lang, text)])
            for source, lang, text in zip(docs["source"], docs["lang"], docs["text"])]
    return np.stack(rows) if rows else np.empty((0, TEXT_FEATURES + METADATA_FEATURES), np.float32)


def _views(features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return features[:, :TEXT_FEATURES], features[:, TEXT_FEATURES:]


_LESSONS = "view int, good double, place int, doc_id long, odds double, features binary"


def surest_documents(docs: DataFrame, classifiers: Sequence[Classifier], known: Sequence[Collection[int]], quota: tuple[int, int],
                     sure: float = 0.95) -> pd.DataFrame:
    """What each view can teach the other: of each source, the documents whose label
    it is surest about.

    ``quota`` says how many bad and good ones of each source, ``known`` the ids that
    the learner of each view has seen.  All of ``docs`` are scored; a task passes on no
    more than it may keep of each source, so that a source of any size is no burden."""
    least = np.log(sure / (1 - sure))
    seen = [np.fromiter(ids, np.int64, len(ids)) for ids in known]
    order = {"by": ["odds", "doc_id", "features"], "ascending": [False, True, True]}

    def best(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates(["view", "doc_id"]).sort_values(**order)
        rank = rows.groupby(["view", "good", "place"]).cumcount()
        return rows[rank < np.where(rows["good"] == 1, quota[1], quota[0])]

    def teach(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = None
        for batch in batches:
            features = _features(batch)
            for view, (part, classifier) in enumerate(zip(_views(features), classifiers)):
                odds = classifier.log_odds(part)
                rows = np.flatnonzero((abs(odds) > least) & ~np.isin(batch["doc_id"], seen[1 - view]))
                fresh = pd.DataFrame({
                    "view": 1 - view, "good": (odds[rows] > 0).astype(float), "place": part_of_source(batch["source"].iloc[rows]),
                    "doc_id": batch["doc_id"].to_numpy()[rows], "odds": abs(odds[rows]).astype(float), "features": rows})
                fresh = best(fresh)
                fresh["features"] = [features[row].tobytes() for row in fresh["features"]]
                kept = fresh if kept is None else best(pd.concat([kept, fresh]))
        if kept is not None:
            yield kept

    found = docs.where("doc_id is not null").select("doc_id", "source", "lang", "text").mapInPandas(teach, _LESSONS)
    rank = F.row_number().over(Window.partitionBy("view", "good", "place").orderBy(F.desc("odds"), "doc_id", "features"))
    chosen = found.withColumn("rank", rank).where(F.col("rank") <= F.when(F.col("good") == 1, quota[1]).otherwise(quota[0]))
    return chosen.drop("rank").toPandas().sort_values(["view", "doc_id", "features"]).drop_duplicates(["view", "doc_id"])


def part_of_source(sources: pd.Series) -> np.ndarray:
    """The place that each source has among the metadata features."""
    return np.array([crc32((source or "").encode()) % _SOURCES for source in sources], np.int32)


def train(docs: DataFrame, labels: DataFrame, max_labelled: int = 4000, rounds: int = 5, per_source: int = 8) -> QualityModel | None:
    """Co-train on at most ``max_labelled`` labelled documents, drawn by a hash of their
    ids, and on what the views teach each other about all documents.

    In each round, a view labels up to ``per_source`` documents of each source for the
    other one, bad and good ones in the proportion of the labels.  If such a document
    has a label already, that one counts.  A fifth of the labelled documents is held
    out for calibration.  None if there are not good and bad ones in both parts."""
    known = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.min("quality").cast("double").alias("good"))
    labelled = (known.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
                .orderBy(F.xxhash64("doc_id", F.lit(7)), "doc_id").limit(max_labelled))

    def described(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["doc_id", "good"]].assign(features=[row.tobytes() for row in _features(batch)])

    rows = (docs.select("doc_id", "source", "lang", "text").join(F.broadcast(labelled), "doc_id")
            .mapInPandas(described, "doc_id long, good double, features binary").toPandas()
            .sort_values(["doc_id", "features"]).drop_duplicates("doc_id"))
    part = np.arange(len(rows)) % 5 == 0
    held_out, taught = rows[part], rows[~part]
    if any(part["good"].nunique() < 2 for part in (held_out, taught)):
        return None

    def matrix(part: pd.DataFrame) -> np.ndarray:
        return np.stack([np.frombuffer(row, np.float32) for row in part["features"]])

    share = float(rows["good"].mean())
    quota = tuple(max(1, round(per_source * part)) for part in (1 - share, share))
    checks, lessons = _views(matrix(held_out)), [taught, taught]
    for turn in range(rounds + 1):
        learned = [calibrate(fit(_views(matrix(lesson))[view], lesson["good"].to_numpy()), checks[view], held_out["good"].to_numpy())
                   for view, lesson in enumerate(lessons)]
        if turn == rounds:
            break
        fresh = surest_documents(docs, learned, [{*rows["doc_id"], *lesson["doc_id"]} for lesson in lessons], quota)
        if fresh.empty:
            break
        ids = docs.sparkSession.createDataFrame([(int(number),) for number in fresh["doc_id"].unique()], "doc_id long")
        labels_of = {row["doc_id"]: row["good"] for row in known.join(F.broadcast(ids), "doc_id", "left_semi").collect()}
        fresh["good"] = [labels_of.get(number, good) for number, good in zip(fresh["doc_id"], fresh["good"])]
        lessons = [pd.concat([lesson, fresh.loc[fresh["view"] == view, ["doc_id", "good", "features"]]])
                   for view, lesson in enumerate(lessons)]
    return QualityModel(*learned, float(np.log(share / (1 - share))))


def score_quality(docs: DataFrame, labels: DataFrame, least: float = 0.5, **limits: int) -> DataFrame:
    """(doc_id, quality, kept) of every row of ``docs`` (doc_id, text, source,
    lang): the chance that the document is good, and whether it is at least
    ``least``.  ``labels`` has doc_id and quality, 1 for good and 0 for bad.

    Null and empty texts, sources and languages are scored like any other value;
    repeated rows and null ids keep their rows.  Without labels of both kinds there
    is nothing to learn: quality is null and everything is kept.  An empty table gives
    an empty one.
    """
    model = train(docs, labels, **limits)
    if model is None:
        return docs.select("doc_id", F.lit(None).cast("double").alias("quality"), F.lit(True).alias("kept"))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["doc_id"]].assign(quality=model.score(*_views(_features(batch))).astype(float))

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", "source", "lang", "text").mapInPandas(score, f"doc_id {kind}, quality double")
            .withColumn("kept", F.col("quality") >= least))
