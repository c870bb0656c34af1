"""Phrases whose words stand together more often than their parts would by chance.

Only the longest windows are counted: each word with the two words that lead it
in the same piece of text, padded where the piece ends. A ROLLUP over language
and the three words then sums them into the counts of all shorter phrases, so no
text is split once per phrase length. Continuations too rare to matter are
padded as well before the ROLLUP, which keeps every sum and drops nearly all rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from delaycast.llm.hashing import LOWER, text_chunks
from delaycast.session import run_folder

# Bytes of text, and rows after the shuffle, that are counted together.
TEXT_BLOCK, ROW_BLOCK = 8 << 20, 1 << 20
# Rows from which the commonest pairs are read, how common such a pair is, and the parts it is spread over.
SAMPLED_ROWS, COMMON, SPREAD = 1000, 1 / 2000, 64
# Parts of one language's phrases that are ranked on their own before the last ranking.
RANKED_PARTS = 64

WORDS = ["first", "second", "third"]
SPACE, BREAK = 1, 2
KIND = np.zeros(256, dtype=np.uint8)
KIND[[32, 9]] = SPACE
KIND[[ord(c) for c in ".,;:!?\n\v\f\r"]] = BREAK


def count_windows(languages: pa.Array, texts: pa.Array) -> Iterator[pa.RecordBatch]:
    """``window, n`` for each block of texts; a window is three words and the language, joined by spaces.

    A-Z are lower-cased. Words past the end of a piece are empty.
    """
    for first, end, data, offsets in text_chunks(texts, TEXT_BLOCK):
        kind = KIND[data]
        inside = kind == 0
        # A word starts after a separator or where a text starts.
        start, stop = inside.copy(), inside.copy()
        start[1:] &= kind[:-1] != 0
        stop[:-1] &= kind[1:] != 0
        filled = np.diff(offsets) > 0
        begin, final = offsets[:-1][filled], offsets[1:][filled] - 1
        start[begin], stop[final] = inside[begin], inside[final]
        starts = np.flatnonzero(start)
        if not len(starts):
            continue
        text = np.searchsorted(offsets, starts, side="right") - 1
        piece = np.searchsorted(np.flatnonzero(kind == BREAK), starts) + text
        letters = LOWER[data[inside]]
        bounds = np.r_[0, np.cumsum(np.flatnonzero(stop) + 1 - starts)]
        words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(letters)).dictionary_encode()
        own = languages.slice(first, end - first).dictionary_encode()
        columns = {"lang": own.indices.to_numpy()[text], "first": words.indices.to_numpy()}
        for k, name in ((1, "second"), (2, "third")):
            lead = np.full(len(starts), len(words.dictionary), dtype=np.int32)  # the padding
            lead[:-k] = np.where(piece[k:] == piece[:-k], columns["first"][k:], lead[:-k])
            columns[name] = lead
        counted = pa.table(columns).group_by(list(columns), use_threads=False).aggregate([([], "count_all")])
        # Like windows side by side take less room in the shuffle.
        counted = counted.sort_by([("first", "ascending"), ("second", "ascending")])
        spelt = pa.concat_arrays([words.dictionary.cast(pa.string()), pa.array([""])])
        parts = [*(spelt.take(counted[c].combine_chunks()) for c in WORDS), own.dictionary.take(counted["lang"].combine_chunks())]
        yield pa.RecordBatch.from_arrays([pc.binary_join_element_wise(*parts, " "), counted["count_all"].combine_chunks()], names=["window", "n"])


def longest_windows(documents: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``window, n`` of all texts, counted within blocks of texts only."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from count_windows(batch.column(0), batch.column(1))

    language = F.coalesce(F.col(lang_col).cast("string"), F.lit("und"))
    return documents.select(language.alias("lang"), F.col(text_col).alias("text")).mapInArrow(counted, "window string, n long")


def _total(table: pa.Table, keys: list[str]) -> pa.Table:
    return table.group_by(keys, use_threads=False).aggregate([("n", "sum")]).rename_columns([*keys, "n"])


def pad_rare_windows(windows: pa.Table, min_count: int, common: pa.Array) -> pa.RecordBatch:
    """``lang, first, second, third, n`` of windows that hold all rows of their pairs of words.

    Thirds rarer than ``min_count`` are added up under an empty third word, and
    pairs rarer than that, unless ``common`` has them, under an empty second.
    """
    windows = _total(windows, ["window"])
    flat = pc.split_pattern(windows["window"].combine_chunks(), " ", max_splits=3).flatten()
    columns = {name: flat.take(pa.array(np.arange(k, len(flat), 4))) for k, name in enumerate([*WORDS, "lang"])}
    pair = pc.binary_join_element_wise(columns["first"], columns["second"], columns["lang"], " ").dictionary_encode()
    at, n = pair.indices.to_numpy(), windows["n"].to_numpy()
    total = np.zeros(len(pair.dictionary), dtype=np.int64)
    np.add.at(total, at, n)
    frequent = total[at] >= min_count
    if len(common):
        frequent |= pc.is_in(pc.binary_join_element_wise(columns["first"], columns["second"], " "), common).to_numpy(zero_copy_only=False)
    columns["third"] = pc.if_else(pa.array((n >= min_count) & frequent), columns["third"], "")
    columns["second"] = pc.if_else(pa.array(frequent), columns["second"], "")
    return _total(pa.table({**columns, "n": n}), ["lang", *WORDS]).combine_chunks().to_batches()[0]


def _whole_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Blocks of rows, sorted by ``pair_hash``, that end where the hash changes."""
    held, rows = [], 0
    for batch in batches:
        held.append(pa.table({name: batch[name] for name in ("window", "pair_hash", "n")}))
        rows += batch.num_rows
        if rows >= ROW_BLOCK:
            block = pa.concat_tables(held)
            hashes = block["pair_hash"].to_numpy()
            end = int(np.searchsorted(hashes, hashes[-1]))
            if end:
                yield block.slice(0, end)
            rest = _total(block.slice(end), ["window", "pair_hash"])
            held, rows = [pa.table({name: rest[name] for name in rest.column_names})], rest.num_rows
    if rows:
        yield pa.concat_tables(held)


def phrase_counts(documents: DataFrame, min_count: int = 10, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``lang, phrase, size, n`` of all phrases of one to three words that occur ``min_count`` times or more.

    The row of size 0 holds the number of words of the language. Windows of one
    pair of words meet in one task; a pair that is common in the first rows is
    spread by its third word instead, which changes no count.
    """
    pair = F.substring_index("window", " ", 2)
    seen = longest_windows(documents.limit(SAMPLED_ROWS), text_col, lang_col).groupBy(pair.alias("pair")).agg(F.sum("n").alias("n"))
    share = F.col("n") / F.sum("n").over(Window.partitionBy())
    common = [r.pair for r in seen.select("pair", share.alias("share")).where(F.col("share") > COMMON).collect()]

    def padded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(common, pa.string())
        for block in _whole_pairs(batches):
            yield pad_rare_windows(block.select(["window", "n"]), min_count, known)

    windows = longest_windows(documents, text_col, lang_col)
    dealt = windows.repartition(F.when(pair.isin(common), F.pmod(F.hash("window"), F.lit(SPREAD))), pair)
    rows = dealt.withColumn("pair_hash", F.xxhash64(pair)).sortWithinPartitions("pair_hash").mapInArrow(
        padded, "lang string, first string, second string, third string, n long")
    words = ["lang", *WORDS]
    level = F.grouping_id()
    summed = rows.groupBy(*words).agg(F.sum("n").alias("n")).rollup(*words).agg(F.sum("n").alias("n"), level.alias("level"))
    # Levels are bit sets of the words left out: 0 none, 1 the third, 3 the second too, 7 all.
    whole = F.when(F.col("level") == 0, F.col("third") != "").when(F.col("level") == 1, F.col("second") != "").otherwise(F.col("level") < 15)
    size = F.when(F.col("level") == 0, 3).when(F.col("level") == 1, 2).when(F.col("level") == 3, 1).otherwise(0)
    return summed.where(whole & ((F.col("n") >= min_count) | (F.col("level") == 7))).select(
        "lang", F.concat_ws(" ", *WORDS).alias("phrase"), size.alias("size"), "n")


def collocations(documents: DataFrame, min_count: int = 10, top: int = 2000, covered_percent: int = 50,
                 text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: each language's ``top`` phrases of two to three words.

    ``a`` counts the phrase and ``n`` all words of the language. A phrase is cut
    in two where that scores lowest, the earliest such cut on ties; ``l`` and
    ``r`` count the parts, and ``score`` is ``a * a / (l * r)`` in millionths,
    rounded down. A phrase goes when a longer one holds it and has at least
    ``covered_percent`` of its count. Ranks follow score, then ``a``, then the
    phrase's bytes.

    A null language counts as ``und``. Null, empty and blank texts hold no words;
    repeated rows count each time; an empty table gives no rows. Other columns
    are not read.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "phrase-counts")
    phrase_counts(documents, min_count, text_col, lang_col).write.parquet(folder)
    counts = spark.read.parquet(folder)
    parts = counts.where("size > 0").select("lang", "phrase", "n")
    found = counts.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))

    cut = F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")
    cuts = found.select("lang", "phrase", "a", "words", cut).select(
        "lang", "phrase", "a", "k", F.concat_ws(" ", F.expr("slice(words, 1, k)")).alias("left"), F.concat_ws(" ", F.expr("slice(words, k + 1, size(words))")).alias("right"))
    scored = (
        cuts.join(parts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
        .join(parts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
        # Decimals of 38 digits, as these products outgrow 64 bits.
        .withColumn("score", F.expr("1000000bd * cast(a AS decimal(15, 0)) * cast(a AS decimal(15, 0)) div (cast(l AS decimal(18, 0)) * cast(r AS decimal(18, 0)))"))
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))

    inner = found.where("size > 2").select("lang", "a", F.explode(F.array(F.expr("slice(words, 1, 2)"), F.expr("slice(words, 2, 2)"))).alias("pair"))
    cover = inner.groupBy("lang", F.concat_ws(" ", "pair").alias("phrase")).agg(F.max("a").alias("longer"))
    kept = scored.join(cover, ["lang", "phrase"], "left").where(F.coalesce(F.col("longer") * 100 < F.col("a") * covered_percent, F.lit(True)))

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.hash("phrase"), F.lit(RANKED_PARTS))
    best = kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    total = counts.where("size = 0").select("lang", "n")
    return ranked.join(total, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def phrase_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per language, the 2000 phrases of all documents whose words keep together most."""
    return collocations(spark.read.parquet(f"{sf_dir}/documents.parquet"))
