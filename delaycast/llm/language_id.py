"""Language of texts by the words they use, and by parts of words that the model has not seen.

A known word scores by the logarithm of its frequency in each language. An
unknown one falls back to its character n-grams: the longest length of which the
model knows any decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaycast.llm.hashing import text_chunks

# Documents that a model is learnt from, and words and n-grams that it keeps, at most.
TRAINING_DOCUMENTS, VOCABULARY = 10_000, 50_000
LONGEST_GRAM = 5
UNKNOWN = "und"

# Letters are A-Z, a-z and all bytes of other alphabets.
IS_LETTER = np.zeros(256, dtype=bool)
IS_LETTER[65:91] = IS_LETTER[97:123] = IS_LETTER[128:] = True


def words_of(texts: pa.Array) -> Iterator[tuple[int, pa.DictionaryArray, np.ndarray]]:
    """``texts, words, text of each word`` for blocks of lower-cased texts."""
    for first, end, data, offsets in text_chunks(pc.utf8_lower(texts), 4 << 20):
        inside = IS_LETTER[data]
        start = inside.copy()
        start[1:] &= ~inside[:-1]
        begin = offsets[:-1][np.diff(offsets) > 0]
        start[begin] = inside[begin]
        starts = np.flatnonzero(start)
        bounds = np.r_[np.searchsorted(np.flatnonzero(inside), starts), np.count_nonzero(inside)]
        letters = data[inside]
        words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(letters)).dictionary_encode()
        yield end - first, words, np.searchsorted(offsets, starts, side="right") - 1


def grams(word: str, size: int) -> list[str]:
    """All ``size`` characters long parts of a word between its edges, which count as characters."""
    word = f"<{word}>"
    return [word[i:i + size] for i in range(len(word) - size + 1)]


class LogFrequencies:
    """Log frequency per language of the commonest keys."""

    def __init__(self, keys: pa.Array, counts: np.ndarray):
        kept = np.lexsort((np.arange(len(keys)), -counts.sum(axis=1)))[:VOCABULARY]
        self.keys, counts = keys.take(pa.array(kept)), counts[kept]
        self.logs = np.log((counts + 0.1) / (counts.sum(axis=0) + 0.1 * max(1, len(kept))))

    @cached_property
    def place(self) -> dict[str, int]:
        return {key: i for i, key in enumerate(self.keys.to_pylist())}


class WordBackoff:
    """Log frequencies of words and, by length, of their character n-grams."""

    def __init__(self, languages: list[str], words: list[str], counts: np.ndarray):
        """``counts`` has a row for each word and a column for each language."""
        self.languages = languages
        self.words = LogFrequencies(pa.array(words, pa.large_string()), counts)
        self.grams = []
        for size in range(1, LONGEST_GRAM + 1):
            parts = [grams(word, size) for word in words]
            found = pa.array([g for part in parts for g in part], pa.large_string()).dictionary_encode()
            total = np.zeros((len(found.dictionary), len(languages)))
            np.add.at(total, found.indices.to_numpy(), np.repeat(counts, [len(part) for part in parts], axis=0))
            self.grams.append(LogFrequencies(found.dictionary, total))
        self.prior = np.log((counts.sum(axis=0) + 1) / (counts.sum() + len(languages)))

    def word_score(self, word: str) -> np.ndarray:
        """Log frequency per language of a word, or the mean of its longest known n-grams."""
        if word in self.words.place:
            return self.words.logs[self.words.place[word]]
        for size in range(LONGEST_GRAM, 0, -1):
            level = self.grams[size - 1]
            known = [level.place[gram] for gram in grams(word, size) if gram in level.place]
            if known:
                return level.logs[known].mean(axis=0)
        return np.zeros(len(self.languages))

    def predict(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """``language number, probability`` of blocks of texts."""
        for count, words, text in words_of(texts):
            at = pc.index_in(words.dictionary, self.words.keys).fill_null(-1).to_numpy()
            scores = self.words.logs[at]
            for i in np.flatnonzero(at < 0):
                scores[i] = self.word_score(words.dictionary[int(i)].as_py())
            ids = words.indices.to_numpy()
            total = np.stack([np.bincount(text, scores[:, k][ids], count) for k in range(len(self.languages))], axis=1) + self.prior
            best = total.argmax(axis=1)
            yield best, 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)


def fit_languages(documents: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id", limit: int = TRAINING_DOCUMENTS) -> WordBackoff:
    """A model of up to ``limit`` documents with text and language, chosen by a hash of their ids.

    No such document gives a model without languages.
    """
    labelled = documents.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    chosen = labelled.select(F.xxhash64(id_col).alias("chosen")).distinct().orderBy("chosen").limit(limit)
    rows = labelled.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"), F.xxhash64(id_col).alias("chosen")).join(F.broadcast(chosen), "chosen")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for texts, words, text in words_of(batch.column(1)):
                own = batch.column(0).slice(first, texts).take(pa.array(text))
                first += texts
                counted = pa.table({"lang": own, "word": words.cast(pa.large_string()).cast(pa.string())}).group_by(["lang", "word"], use_threads=False).aggregate([([], "count_all")])
                yield from counted.rename_columns(["lang", "word", "n"]).to_batches()

    counted = rows.select("lang", "text").mapInArrow(count, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    best = counted.orderBy(F.desc("n"), "word", "lang").limit(VOCABULARY).toArrow()
    languages = sorted(set(best["lang"].to_pylist()))
    words = best["word"].combine_chunks().dictionary_encode()
    counts = np.zeros((len(words.dictionary), len(languages)))
    counts[words.indices.to_numpy(), pc.index_in(best["lang"], pa.array(languages, pa.string())).to_numpy()] = best["n"].to_numpy()
    return WordBackoff(languages, words.dictionary.to_pylist(), counts)


def with_language(documents: DataFrame, model: WordBackoff, text_col: str = "text") -> DataFrame:
    """All columns, plus ``lang_pred`` and ``score``, 0 to 1: how likely that language is among the known ones.

    Null texts, and texts without a letter, are ``und`` with score 0, and so are
    all texts under a model without languages. Existing columns of these names are
    replaced. Long texts are read whole.
    """
    names = pa.array([*model.languages, UNKNOWN], pa.string())

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, score = np.full(batch.num_rows, len(model.languages)), np.zeros(batch.num_rows)
            if model.languages and batch.num_rows:
                best, score = (np.concatenate(x) for x in zip(*model.predict(batch.column(text_col))))
            spoken = pc.fill_null(pc.match_substring_regex(batch.column(text_col), "\\pL"), False)
            columns = [pc.if_else(spoken, names.take(pa.array(best)), UNKNOWN), pc.if_else(spoken, pa.array(score), 0.0)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names=[*batch.schema.names, "lang_pred", "score"])

    rows = documents.drop("lang_pred", "score")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(predicted, f"{fields}, lang_pred string, score double")


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its language by a model that saw three quarters of the ids."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = fit_languages(documents.where(~held_out))
    return with_language(documents.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
