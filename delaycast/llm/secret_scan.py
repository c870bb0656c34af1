"""Secrets in text: known forms by pattern, others by character Markov models."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
# A run of letters and digits is taken whole, so shorter matches never hide longer ones.
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-."
CODE = {c: i + 1 for i, c in enumerate(ALPHABET)}
# Documents whose strings train the models, at most.
TRAINING_DOCUMENTS = 2000
# Log-likelihood ratio per character from which a string counts as random.
THRESHOLD = 0.5
BACKOFF = 5


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """``start, kind, end`` of the known forms, leftmost and non-overlapping per kind."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(spans)


def _codes(string: str) -> np.ndarray:
    return np.array([0, *(CODE.get(c, 0) for c in string)])


def train_models(samples: list[tuple[str, int]]) -> np.ndarray:
    """Log-likelihood ratio of each character after each other, random strings (label 1) against ordinary ones (0)."""
    size = len(ALPHABET) + 1
    counts = np.zeros((2, size, size))
    for string, label in samples:
        codes = _codes(string)
        np.add.at(counts[label], (codes[:-1], codes[1:]), 1)
    # After a character that was seen seldom, the plain frequency of the next one counts more.
    plain = counts.sum(axis=1, keepdims=True) + 1
    plain /= plain.sum(axis=2, keepdims=True)
    chance = np.log((counts + BACKOFF * plain) / (counts.sum(axis=2, keepdims=True) + BACKOFF))
    return chance[1] - chance[0]


def randomness(string: str, ratios: np.ndarray) -> float:
    """Mean log-likelihood ratio per character."""
    codes = _codes(string)
    return float(ratios[codes[:-1], codes[1:]].mean()) if string else 0.0


def labelled_strings(documents: DataFrame, id_col: str, text_col: str, limit: int = TRAINING_DOCUMENTS) -> list[tuple[str, int]]:
    """Strings of up to ``limit`` documents: values in known secret forms are random, other words ordinary."""
    chosen = documents.select(id_col, F.xxhash64(id_col).alias("h")).orderBy("h", id_col).limit(limit).select(id_col).distinct()

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[str, int] = {}
            for text in batch.column(0).to_pylist():
                text = text or ""
                for start, kind, end in base_spans(text):
                    found[re.split("[\"' :=]", text[start:end])[-1]] = 1
                for word in re.findall(r"[A-Za-z_]{4,}", text):
                    found.setdefault(word, 0)
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int32())], names=["string", "label"])

    counted = documents.join(chosen, id_col, "left_semi").select(text_col).mapInArrow(strings, "string string, label int")
    by_label = [counted.where(F.col("label") == label).distinct().orderBy(F.xxhash64("string")).limit(20000) for label in (0, 1)]
    return [(r.string, r.label) for r in by_label[0].unionByName(by_label[1]).collect()]


def find_secrets(documents: DataFrame, samples: list[tuple[str, int]], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, spans``: an array of ``kind, start, end`` (in code points, end exclusive), by start and kind.

    Known forms are assignments to words like ``password``, access keys and long
    hexadecimal runs. Any other string of 20 or more characters with a digit
    and a letter is of kind ``random`` if models trained on ``samples`` of
    (string, 1 if random) find it likelier random than ordinary.

    A null or empty text has no spans. Each row gets a result of its own,
    also where ids repeat or are null. Without samples nothing is ``random``.
    Other columns are ignored.
    """
    ratios = train_models(samples)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            result = []
            for text in batch.column(1).to_pylist():
                text = text or ""
                spans = base_spans(text)
                known = list(spans)
                for m in CANDIDATE.finditer(text):
                    string = m.group()
                    if (not any(a < m.end() and m.start() < b for a, _, b in known)
                            and re.search("[0-9]", string) and re.search("[A-Za-z]", string)
                            and randomness(string, ratios) > THRESHOLD):
                        spans.append((m.start(), 3, m.end()))
                result.append([{"kind": KINDS[k], "start": a, "end": b} for a, k, b in sorted(spans)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(result, pa.list_(pa.struct(
                [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))], names=["id", "spans"])

    kind = documents.schema[id_col].dataType.simpleString()
    return documents.select(id_col, text_col).mapInArrow(
        scan, f"id {kind}, spans array<struct<kind:string,start:long,end:long>>").withColumnRenamed("id", id_col)


def secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: secrets of each known form, a digest of their places, and all places found."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = find_secrets(documents, labelled_strings(documents, "doc_id", "text"))
    base = F.filter("spans", lambda x: x.kind != "random")
    written = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")
    count = lambda kind: F.size(F.filter("spans", lambda x: x.kind == kind)).cast("long")
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
