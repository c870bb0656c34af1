"""Documents that contain benchmark items, found with a block-max BM25 index of the items."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaycast.llm.hashing import LOWER, RunningHash, text_chunks, word_bounds, word_hashes

K1, B = 1.2, 0.75
BLOCK = 16  # items that share one upper bound per word
PASSAGE, STEP = 64, 32  # words of a passage, and from one to the next
ITEMS_AT_ONCE = 20_000  # larger benchmarks are searched in several passes
PHRASE = 3  # words of the phrases that question and answer must share with a document


class ItemIndex:
    """Inverted lists from words to items, in blocks, with the largest BM25 weight of each word in each block."""

    def __init__(self, ids: list, texts: list[str | None], least_score: float):
        _, _, data, offsets = next(text_chunks(pa.array(texts, pa.string()), 1 << 62))
        data = LOWER[data]
        starts, ends, before = word_bounds(data, offsets)
        words = word_hashes(data, starts, ends)
        running, length = RunningHash(words), np.diff(before)
        self.ids = ids
        self.halves = []
        for a, b in zip(before[:-1], before[1:]):
            at = np.arange(a, max(b - PHRASE, a) + 1)
            phrases = running.of(at, np.minimum(at + PHRASE, b)) if b > a else np.zeros(0, np.uint64)
            self.halves.append((phrases[: (len(phrases) + 1) // 2], phrases[len(phrases) // 2:]))
        item = np.repeat(np.arange(len(ids)), length)
        self.vocabulary, term = np.unique(words, return_inverse=True)
        posting, times = np.unique(term * len(ids) + item, return_counts=True)
        term, item = posting // max(len(ids), 1), posting % max(len(ids), 1)
        spread = np.bincount(term, minlength=len(self.vocabulary))
        idf = np.log(1 + (len(ids) - spread + 0.5) / (spread + 0.5))
        weight = idf[term] * times * (K1 + 1) / (times + K1 * (1 - B + B * length[item] / max(length.mean(), 1)))
        own = np.bincount(item, weight, len(ids))
        # A long item reaches past the passage, so less of its own score is asked for.
        self.least = np.where(length > 0, least_score * own * np.minimum(1, STEP / np.maximum(length, 1)), np.inf)
        self.item, self.weight = item, weight
        self.first = np.searchsorted(term, np.arange(len(self.vocabulary) + 1))
        block, at = np.unique(term * (len(ids) // BLOCK + 1) + item // BLOCK, return_index=True)
        self.block = block % (len(ids) // BLOCK + 1)
        self.block_weight = np.maximum.reduceat(weight, at) if len(at) else weight
        self.block_first = np.searchsorted(block // (len(ids) // BLOCK + 1), np.arange(len(self.vocabulary) + 1))
        self.block_least = np.minimum.reduceat(self.least, np.arange(0, len(ids), BLOCK)) if ids else self.least

    @staticmethod
    def _lists(first: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``terms`` each entry of their joined lists belongs to, and where it stands."""
        count = first[terms + 1] - first[terms]
        owner = np.repeat(np.arange(len(terms)), count)
        return owner, first[terms][owner] + np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)

    def search(self, words: np.ndarray, passage: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``passage, item, score`` of all items that score enough for the distinct words of a passage."""
        at = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        known = self.vocabulary[at] == words
        query = np.unique(passage[known] * len(self.vocabulary) + at[known])
        passage, term = query // len(self.vocabulary), query % len(self.vocabulary)
        # Blocks whose bounds add up to too little are passed over as a whole.
        blocks = len(self.block_least)
        owner, entry = self._lists(self.block_first, term)
        n = int(passage.max()) + 1 if len(passage) else 0
        bound = np.bincount(passage[owner] * blocks + self.block[entry], self.block_weight[entry], n * blocks)
        open_ = bound >= np.tile(self.block_least, n)
        live = np.flatnonzero(open_.reshape(n, blocks).any(axis=1)) if n else np.zeros(0, np.int64)
        of_live = np.isin(passage, live)
        passage, term = passage[of_live], term[of_live]
        owner, entry = self._lists(self.first, term)
        scored = open_[passage[owner] * blocks + self.item[entry] // BLOCK] if n else np.zeros(0, bool)
        pair, inverse = np.unique(passage[owner][scored] * len(self.ids) + self.item[entry][scored], return_inverse=True)
        score = np.bincount(inverse, self.weight[entry][scored], len(pair))
        item = pair % len(self.ids)
        enough = score >= self.least[item]
        return (pair // len(self.ids))[enough], item[enough], score[enough]


def _find(batches: Iterator[pa.RecordBatch], index: ItemIndex, text_col: str, overlap: float, kind: pa.DataType) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        leaks: list[list] = []
        for first, end, data, offsets in text_chunks(batch.column(text_col)):
            data = LOWER[data]
            starts, ends, before = word_bounds(data, offsets)
            words = word_hashes(data, starts, ends)
            running = RunningHash(words)
            # Every word belongs to the passage that starts in its step and to the one before.
            step = (np.arange(len(words)) - np.repeat(before[:-1], np.diff(before))) // STEP
            base = np.r_[0, np.cumsum(np.diff(before) // STEP + 1)]
            at = step + np.repeat(base[:-1], np.diff(before))
            again = step > 0
            passage, item, score = index.search(np.r_[words, words[again]], np.r_[at, at[again] - 1])
            found: dict[tuple[int, int], float] = {}
            for text, i, s in zip(np.searchsorted(base, passage, side="right") - 1, item, score):
                found[text, i] = max(s, found.get((text, i), 0.0))
            result: list[list] = [[] for _ in range(end - first)]
            phrases = None
            for (text, i), s in sorted(found.items()):
                if phrases is None or phrases[0] != text:
                    p = np.arange(before[text], max(before[text + 1] - PHRASE, before[text]) + 1)
                    phrases = text, running.of(p, np.minimum(p + PHRASE, before[text + 1]))
                shared = min(float(np.isin(half, phrases[1]).mean()) for half in index.halves[i])
                if shared >= overlap:
                    result[text].append({"item_id": index.ids[i], "score": float(s), "overlap": shared})
            leaks += result
        column = pa.array(leaks, pa.list_(pa.struct([("item_id", kind), ("score", pa.float64()), ("overlap", pa.float64())])))
        yield pa.RecordBatch.from_arrays([*batch.columns, column], names=[*batch.schema.names, "_found"])


def with_leaks(documents: DataFrame, items: DataFrame, text_col: str = "text", item_id: str = "item_id", item_text: str = "text",
               least_score: float = 0.5, overlap: float = 0.5) -> DataFrame:
    """All columns, plus ``leaks``: an array of the items found in each text, with score and overlap.

    Every passage of 64 words, half overlapping the next, is a BM25 query over the items. An item
    is retrieved if it scores ``least_score`` of what its own text would. It is found if
    the document also has at least ``overlap`` of the three-word phrases of its
    first half, the question, and of its second, the answer. Words are compared
    with A-Z in lower case.

    Null or empty texts, on either side, are never found. Repeated rows are
    judged alike, each by itself; items that repeat are all reported. An
    existing column ``leaks`` is replaced.
    """
    found = documents.drop("leaks")
    kind = items.schema[item_id].dataType.simpleString()
    leak = f"array<struct<item_id:{kind},score:double,overlap:double>>"
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in found.schema)
    found = found.withColumn("leaks", F.array().cast(leak))
    items = items.where(F.trim(item_text) != "").select(item_id, item_text)
    parts = -(-items.count() // ITEMS_AT_ONCE)
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64(item_id, item_text), F.lit(parts)) == part).toArrow()
        if not rows.num_rows:
            continue
        index = ItemIndex(rows[0].to_pylist(), rows[1].to_pylist(), least_score)
        found = found.mapInArrow(
            lambda b, index=index, kind=rows[0].type: _find(b, index, text_col, overlap, kind), f"{fields}, leaks {leak}, _found {leak}"
        ).withColumn("leaks", F.concat("leaks", "_found")).drop("_found")
    return found


def decontamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document that contains a benchmark item, with the item, its score and the overlap."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    leaks = with_leaks(documents, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return leaks.select("doc_id", F.inline("leaks"))
