"""Quality rules for text, compiled from a table of thresholds into one projection."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from delaycast.llm.expressions import let, once

SPACE = "[\\x20\\x09-\\x0D]+"
SYMBOLS = "#*$%&|<>"

# Common words of English, German, French and Spanish, as they stand inside sentences.
STOP_WORDS = (
    "the of and to in that is it for with on are as was be this from by at an or "
    "der die das und ist ein eine den von zu mit im sich für auf nicht als des "
    "le la les et de des du un une est en que qui dans pour sur au avec "
    "el los las y que del se por con para una su al lo es"
).split()

# Measure, smallest and largest accepted value.
THRESHOLDS = (
    ("n_words", 50, None),
    ("word_length", 2.0, 15.0),
    ("symbols_per_word", None, 0.3),
    ("stop_words_per_word", 0.03, None),
    ("duplicate_line_share", None, 0.5),
    ("repeated_word_share", None, 0.5),
)


def repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur twice or more in ``words``."""
    def covered(sorted_windows: Column) -> Column:
        def again(x: Column, i: Column) -> Column:
            return F.coalesce(x.h == F.get(sorted_windows, i - 1).h, F.lit(False)) | F.coalesce(
                x.h == F.get(sorted_windows, i + 1).h, F.lit(False))
        return let(F.array_sort(F.transform(F.filter(sorted_windows, again), lambda x: x.i)), width)

    def width(starts: Column) -> Column:
        reach = F.transform(starts, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - x, F.lit(3))))
        return F.aggregate(reach, F.lit(0).cast("long"), lambda total, x: total + x)

    def windows(hashes: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.size(hashes) - 3),
            lambda i: F.struct(F.xxhash64(F.get(hashes, i), F.get(hashes, i + 1), F.get(hashes, i + 2)).alias("h"), i.alias("i")))

    return F.when(F.size(words) < 3, F.lit(0).cast("long")).otherwise(
        let(F.transform(words, lambda w: F.xxhash64(w)), lambda hashes: let(F.sort_array(windows(hashes)), covered)))


def measures(text: Column) -> Column:
    """Struct of the counts of one text."""
    def of_words(words: Column) -> Column:
        stop = F.size(F.filter(words, lambda w: w.isin(STOP_WORDS)))
        lines = F.filter(F.split(text, "\n"), lambda x: F.regexp_like(x, F.lit("[^\\x20\\x09-\\x0D]")))
        return let(lines, lambda kept: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            (F.length(text) - F.length(F.regexp_replace(text, f"[{SYMBOLS}]+", ""))).cast("long").alias("n_symbols"),
            (F.size(kept) - F.size(F.array_distinct(kept))).cast("long").alias("n_dup_lines"),
            repeated_words(words).alias("n_repeat_words"),
            stop.alias("n_stop_words"), F.size(kept).alias("n_lines")))

    return let(F.filter(F.split(text, SPACE), lambda w: w != ""), of_words)


def with_quality_verdict(documents: DataFrame, text_col: str = "text", thresholds=THRESHOLDS) -> DataFrame:
    """All columns, plus ``quality``: a struct of counts, ``base_failed`` and ``kept``.

    ``kept`` is true if every measure lies within its thresholds and the text
    passes the base rule: 50 words or more, at most half of them in repeated
    three-word windows. A null or empty text has no words and fails. Every
    row is judged alone, so repeated rows get equal verdicts. An existing
    column named ``quality`` is replaced.
    """
    m = F.col("quality")
    words = F.greatest(m.n_words, F.lit(1))
    value = {
        "n_words": m.n_words,
        "word_length": m.word_chars / words,
        "symbols_per_word": m.n_symbols / words,
        "stop_words_per_word": m.n_stop_words / words,
        "duplicate_line_share": m.n_dup_lines / F.greatest(m.n_lines, F.lit(1)),
        "repeated_word_share": m.n_repeat_words / words,
    }
    within = [value[name] >= low for name, low, _ in thresholds if low is not None]
    within += [value[name] <= high for name, _, high in thresholds if high is not None]
    failed = (m.n_words < 50) | (100 * m.n_repeat_words > 50 * m.n_words)
    others = [c for c in documents.columns if c != "quality"]
    return documents.select(*others, once(measures(F.coalesce(F.col(text_col), F.lit("")))).alias("quality")).withColumn(
        "quality", m.withField("base_failed", failed).withField("kept", reduce(Column.__and__, within, ~failed)))


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its counts and whether the rules keep it."""
    judged = with_quality_verdict(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    return judged.select("doc_id", *(f"quality.{c}" for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")))
