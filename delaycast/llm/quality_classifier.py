"""Text quality learnt from labelled documents by attention over their passages."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaycast.llm.hashing import text_chunks, word_bounds, word_hashes

PASSAGE = 100  # words
# Labelled documents that a model is fitted on, at most.
TRAINING_DOCUMENTS = 6000
HIDDEN, STEPS, RATE = 12, 400, 0.03

# Bytes counted per passage: capitals, digits, sentence marks, other signs, table bars, bytes of non-ASCII letters.
BYTE_CLASSES = np.zeros((6, 256), dtype=np.int32)
BYTE_CLASSES[0, 65:91] = 1
BYTE_CLASSES[1, 48:58] = 1
BYTE_CLASSES[2, [ord(c) for c in ".,;:?"]] = 1
BYTE_CLASSES[3, [ord(c) for c in "!#$%&*+/<=>@\\^_~"]] = 1
BYTE_CLASSES[4, ord("|")] = 1
BYTE_CLASSES[5, 128:] = 1
FEATURES = len(BYTE_CLASSES) + 4


def passage_features(column: pa.Array) -> Iterator[np.ndarray]:
    """A row of features for each passage of each text; a text without words has one row of zeros."""
    for first, end, data, offsets in text_chunks(column):
        starts, ends, before = word_bounds(data, offsets)
        words = word_hashes(data, starts, ends)
        size = ends - starts
        same = np.zeros((2, len(words)))
        for i in (1, 2):  # words that repeat the last word or the one before
            same[i - 1, i:] = words[i:] == words[:-i]
        sums = [np.r_[0, np.cumsum(c[data])] for c in BYTE_CLASSES]
        per_word = [np.r_[0, np.cumsum(x)] for x in (size, *same)]
        for a, b in zip(before[:-1], before[1:]):
            if a == b:
                yield np.zeros((1, FEATURES))
                continue
            p = np.arange(a, b, PASSAGE)
            q = np.minimum(p + PASSAGE, b)
            n, total = q - p, per_word[0][q] - per_word[0][p]
            yield np.stack([
                *((s[ends[q - 1]] - s[starts[p]]) / total for s in sums),
                total / n / 10, *((s[q] - s[p]) / n for s in per_word[1:]), n / PASSAGE], axis=1)


class PassageAttention:
    """Encodes passages, weighs them by gated attention and scores the weighted mean."""

    def __init__(self, seed: int = 7):
        random = np.random.default_rng(seed)
        shapes = {"encode": (FEATURES + 1, HIDDEN), "content": (HIDDEN, HIDDEN), "gate": (HIDDEN, HIDDEN), "attend": (HIDDEN,), "judge": (HIDDEN,), "bias": (1,)}
        self.weights = {k: random.normal(0, 0.5 / s[0] ** 0.5, s) for k, s in shapes.items()}
        self.mean, self.scale = np.zeros(FEATURES), np.ones(FEATURES)

    def _forward(self, x: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        count = np.diff(np.r_[first, len(x)])
        x = np.c_[np.clip((x - self.mean) / self.scale, -8, 8), np.ones(len(x))]
        h = np.tanh(x @ w["encode"])
        content, gate = np.tanh(h @ w["content"]), 1 / (1 + np.exp(-h @ w["gate"]))
        e = np.exp(np.clip((content * gate) @ w["attend"], -30, 30))
        share = e / np.repeat(np.add.reduceat(e, first), count)
        z = np.add.reduceat(share[:, None] * h, first)
        score = 1 / (1 + np.exp(-np.clip(z @ w["judge"] + w["bias"], -30, 30)))
        return {"x": x, "h": h, "content": content, "gate": gate, "share": share, "z": z, "score": score, "count": count}

    def score(self, passages: list[np.ndarray]) -> np.ndarray:
        return self._forward(np.concatenate(passages), np.cumsum([0, *map(len, passages[:-1])]))["score"]

    def fit(self, passages: list[np.ndarray], labels: np.ndarray) -> PassageAttention:
        """Gradient descent on the log loss, with Adam's step sizes."""
        if not passages:
            return self
        x, first = np.concatenate(passages), np.cumsum([0, *map(len, passages[:-1])])
        self.mean, self.scale = x.mean(axis=0), x.std(axis=0) + 1e-3
        w = self.weights
        speed = {k: np.zeros_like(v) for k, v in w.items()}
        power = {k: np.zeros_like(v) for k, v in w.items()}
        for t in range(1, STEPS + 1):
            f = self._forward(x, first)
            wrong = (f["score"] - labels) / len(labels)
            dz = np.repeat(wrong, f["count"])[:, None] * w["judge"]
            pull = (dz * (f["h"] - np.repeat(f["z"], f["count"], axis=0))).sum(axis=1) * f["share"]
            inner = pull[:, None] * w["attend"]
            d_content = inner * f["gate"] * (1 - f["content"] ** 2)
            d_gate = inner * f["content"] * f["gate"] * (1 - f["gate"])
            dh = (f["share"][:, None] * dz + d_content @ w["content"].T + d_gate @ w["gate"].T) * (1 - f["h"] ** 2)
            gradient = {
                "encode": f["x"].T @ dh, "content": f["h"].T @ d_content, "gate": f["h"].T @ d_gate,
                "attend": pull @ (f["content"] * f["gate"]), "judge": wrong @ f["z"], "bias": wrong.sum(keepdims=True)}
            for k, g in gradient.items():
                speed[k] = 0.9 * speed[k] + 0.1 * g
                power[k] = 0.999 * power[k] + 0.001 * g * g
                w[k] = w[k] - RATE * (speed[k] / (1 - 0.9**t)) / ((power[k] / (1 - 0.999**t)) ** 0.5 + 1e-8)
        return self


def fit_quality(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality", limit: int = TRAINING_DOCUMENTS) -> PassageAttention:
    """A model of up to ``limit`` labelled documents, chosen by a hash of their ids; null labels don't count."""
    chosen = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).select(id_col, F.col(label_col).alias("_label")).orderBy(
        F.xxhash64(id_col), "_label").limit(limit)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.array([x.ravel() for x in passage_features(batch.column(2))], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), rows], names=["id", "label", "x"])

    kind = documents.schema[id_col].dataType.simpleString()
    rows = documents.select(id_col, text_col).join(F.broadcast(chosen), id_col).select(id_col, F.col("_label").cast("int"), text_col).mapInArrow(
        features, f"id {kind}, label int, x array<double>").orderBy("id", "label").toArrow()
    passages = [np.array(x).reshape(-1, FEATURES) for x in rows["x"].to_pylist()]
    return PassageAttention().fit(passages, rows["label"].to_numpy())


def with_quality_score(documents: DataFrame, model: PassageAttention, text_col: str = "text") -> DataFrame:
    """All columns, plus ``score``, 0 to 1: how likely the text is of good quality.

    Only the text counts. Null and empty texts are scored as one empty passage,
    repeated rows alike, and long texts by all of their passages. An existing
    column ``score`` is replaced.
    """
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                score = model.score(list(passage_features(batch.column(text_col))))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score)], names=[*batch.schema.names, "score"])

    rows = documents.drop("score")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(scored, f"{fields}, score double")


def quality_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its quality score by a model that saw four fifths of the labelled ids."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = fit_quality(documents, spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out))
    return with_quality_score(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
