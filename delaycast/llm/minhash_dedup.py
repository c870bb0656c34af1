"""Near-duplicate documents by bottom-k sketches of their word shingles.

One hash function orders all shingles; a document's sketch is its smallest
``SKETCH`` distinct hashes. Documents that share enough retained values become
candidates, the sketch of their union estimates their similarity, and the full
shingle sets decide.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from delaycast.llm.hashing import LOWER, RunningHash, text_chunks, word_bounds, word_hashes
from delaycast.llm.repeats import whole_groups, with_row_key
from delaycast.operators.components import connected_components
from delaycast.session import run_folder

SHINGLE = 5
# Values retained of every document, and of those that may have near copies.
SKETCH, WIDE_SKETCH = 64, 256
# Members of a list that all others of the list meet first.
LEADERS = 12
# Members of a list that are compared with as many others at a time.
PART = 1000


def least_share(size: int, percent: int) -> float:
    """Share of a sketch of ``size`` values that similar documents have in common, but for rare pairs.

    It is the similarity itself on average; this is six standard deviations less for the first, small sketch
    and four for the wide one. Of pairs at exactly 75 percent, the small sketch misses one in 40 million, and
    the two tests of the wide one up to one in 15,000 each. Pairs that are more alike are missed far less.
    """
    part = percent / 100
    return part - (6 if size <= SKETCH else 4) * (part * (1 - part) / size) ** 0.5


def least_shared(size: int, percent: int) -> Column:
    """How many of its retained values a set of ``n`` shingles shares with any similar set.

    Small sets, and all that are similar to them, retain every value, so nothing is left to chance.
    """
    whole = F.ceil(F.col("n") * percent / 100)
    return F.when(F.col("n") * 100 <= size * percent, whole).otherwise(F.ceil(F.col("m") * least_share(size, percent))).cast("int")


def shingle_sets(column: pa.Array, shingle: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    for first, end, data, offsets in text_chunks(column):
        data = LOWER[data]
        starts, ends, before = word_bounds(data, offsets)
        hashes = RunningHash(word_hashes(data, starts, ends))
        for a, b in zip(before[:-1], before[1:]):
            at = np.arange(a, max(b - shingle, a) + 1) if b > a else np.zeros(0, np.int64)
            yield np.unique(hashes.of(at, np.minimum(at + shingle, b)))


def _sketches(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = []
        for s in shingle_sets(batch.column("text"), shingle):
            digest = hashlib.blake2b(s.tobytes(), digest_size=8).digest()
            sets.append((int.from_bytes(digest, "little", signed=True), len(s), s[:SKETCH].view(np.int64)))
        yield pa.RecordBatch.from_arrays([
            batch.column("key"), batch.column("id"), pa.array([x[0] for x in sets], pa.int64()), pa.array([x[1] for x in sets], pa.int64()),
            pa.array([x[2] for x in sets], pa.list_(pa.int64())),
        ], names=["key", "id", "set", "n", "sketch"])


def _wide_sketches(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = list(shingle_sets(batch.column("text"), shingle))
        yield pa.RecordBatch.from_arrays([
            batch.column("set"), pa.array([len(s) for s in sets], pa.int64()),
            pa.array([s[:WIDE_SKETCH].view(np.int64) for s in sets], pa.list_(pa.int64())),
        ], names=["set", "n", "sketch"])


def shared_counts(values: np.ndarray, owner: np.ndarray, n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many values each left and each right set have in common; ``owner`` is the set of each value, of ``n`` sets."""
    _, column, count = np.unique(values, return_inverse=True, return_counts=True)
    column_of = np.cumsum(count > 1) - 1
    common = count[column] > 1
    holds = np.zeros((n, int((count > 1).sum())), dtype=np.float32)
    holds[owner[common], column_of[column[common]]] = 1
    return holds[left] @ holds[right].T


def likely_links(values: np.ndarray, m: np.ndarray, n: np.ndarray, least: np.ndarray, component: np.ndarray,
                 left: np.ndarray, right: np.ndarray, met: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a left and a right set, of different components and not ``met`` elsewhere, whose sketches look similar enough.

    ``values`` holds the sketches end to end, ``m`` their sizes. One matrix product counts the values that each
    two sketches share. Up to the smaller of both largest values, two sketches hold all of their sets' union,
    and the common share of that estimates the similarity. It is exact for sets that are retained whole; of
    their links, one to each component is enough.
    """
    owner = np.repeat(np.arange(len(m)), m)
    shared = shared_counts(values, owner, len(m), left, right)
    i, j = np.nonzero(
        (shared >= least[left][:, None]) & (shared >= least[right]) & (component[left][:, None] != component[right]) & ~met)
    shared = shared[i, j]
    i, j = left[i], right[j]

    whole = n == m
    ends = np.cumsum(m)
    last = np.where(whole, np.int64(0xFFFFFFFF), values[ends - 1].astype(np.int64))
    upto = np.minimum(last[i], last[j])
    keys = (owner << 32) | values.astype(np.int64)
    held = lambda x: np.searchsorted(keys, (x << 32) | upto, side="right") - (ends - m)[x]
    union = held(i) + held(j) - shared
    exact = whole[i] & whole[j]
    similar = np.where(exact, 100 * shared >= percent * union, shared >= least_share(WIDE_SKETCH, percent) * union)
    i, j, exact = i[similar], j[similar], exact[similar]
    _, one = np.unique(np.stack([i, component[j]])[:, exact], axis=1, return_index=True)
    chosen = np.r_[np.flatnonzero(exact)[one], np.flatnonzero(~exact)]
    return i[chosen], j[chosen]


def _compare(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Likely links within each block. Sets that are on several lists together are linked in the list of the smallest value only."""
    for table in whole_groups(batches, "block"):
        block, first = table["block"].to_numpy(), table["first"].to_numpy()
        n, least, component, sets = (table[c].to_numpy() for c in ("n", "least", "component", "set"))
        sketch = table["sketch"].combine_chunks()
        offsets, values = sketch.offsets.to_numpy(), sketch.values.to_numpy().view(np.uint32)
        listed = table["listed"].combine_chunks()
        on, lists = listed.offsets.to_numpy(), listed.values.to_numpy()
        own = table["value"].to_numpy()
        edges = np.flatnonzero(np.r_[True, np.diff(block) != 0, True])
        for a, b in zip(edges[:-1], edges[1:]):
            left, right = np.flatnonzero(first[a:b]), np.flatnonzero(~first[a:b])
            if not len(right):  # one part of a list, compared with itself
                names, code, count = np.unique(component[a:b], return_inverse=True, return_counts=True)
                left, right = np.flatnonzero(code != count.argmax()), left
            if not len(left):
                continue
            other, owner = lists[on[a]:on[b]], np.repeat(np.arange(b - a), np.diff(on[a:b + 1]))
            smaller = other < own[a]
            met = shared_counts(other[smaller], owner[smaller], b - a, left, right) > 0
            i, j = likely_links(
                values[offsets[a]:offsets[b]], np.diff(offsets[a:b + 1]), n[a:b], least[a:b], component[a:b], left, right, met, percent)
            if len(i):
                x, y = np.unique(np.sort(np.stack([sets[a:b][i], sets[a:b][j]]), axis=0), axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(x), pa.array(y)], names=["a", "b"])


def shared_values(sketches: DataFrame) -> DataFrame:
    """``set, n, m, value, count``: retained values that several sets have, with how many do; m is the sketch's size."""
    values = sketches.select("set", "n", F.size("sketch").alias("m"), F.explode("sketch").alias("value"))
    return values.join(values.groupBy("value").count().where("count > 1"), "value")


def _verify(batches: Iterator[pa.RecordBatch], shingle: int, percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = zip(shingle_sets(batch.column("a_text"), shingle), shingle_sets(batch.column("b_text"), shingle))
        keep = []
        for i, (left, right) in enumerate(sets):
            common = len(np.intersect1d(left, right, assume_unique=True))
            if 100 * common >= percent * (len(left) + len(right) - common):
                keep.append(i)
        yield batch.select(["a", "b"]).take(pa.array(keep, pa.int64()))


def near_duplicate_groups(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle: int = SHINGLE, percent: int = 75) -> DataFrame:
    """``id, n_shingles, component_id, kept``: groups of documents linked by similar shingle sets.

    Two documents are linked if ``percent`` of the union of their sets is
    common to both. ``component_id`` is the smallest id of all documents
    reachable over links; the document of that id is the one ``kept``.

    Words are parted by ASCII white space and compared with A-Z in lower case.
    A text of fewer words than a shingle forms one shorter shingle. A null or
    empty text has none and is linked with nothing. A row without an id never
    names a group; a group without any id has none as its component, and all of
    it is kept. Rows that repeat an id are each judged by their own text.
    An empty table gives an empty result. Other columns are ignored.
    """
    spark = documents.sparkSession
    kind = documents.schema[id_col].dataType.simpleString()
    rows = with_row_key(documents, id_col, text_col)
    folder = run_folder(spark, "near-duplicates")
    rows.mapInArrow(lambda b: _sketches(b, shingle), f"key long, id {kind}, set long, n long, sketch array<long>").write.parquet(f"{folder}/sketches")
    sketches = spark.read.parquet(f"{folder}/sketches")

    # Equal sets are one vertex, so exact copies never meet in pairs. Only sets
    # that share enough of their sketches with others need their texts again.
    distinct = sketches.where("n > 0").groupBy("set").agg(F.first("n").alias("n"), F.first("sketch").alias("sketch"), F.min("id").alias("id"))
    hopeful = shared_values(distinct).groupBy("set", "n", "m").count().where(
        F.col("count") >= least_shared(SKETCH, percent)).select("set")
    chosen = sketches.join(hopeful, "set", "left_semi").groupBy("set").agg(F.min("key").alias("key"))
    rows.select("key", "text").join(chosen, "key").groupBy("set").agg(F.first("text").alias("text")).write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")
    texts.mapInArrow(lambda b: _wide_sketches(b, shingle), "set long, n long, sketch array<long>").write.parquet(f"{folder}/wide")

    # Two sketches with that share in common also have one of their rarer values in
    # common: each may leave out its commonest ones, all but one of the share.
    ranked = shared_values(spark.read.parquet(f"{folder}/wide")).groupBy("set", "n", "m").agg(
        F.sort_array(F.collect_list(F.struct("count", "value"))).alias("shared"), (F.sum("count") / F.col("m")).alias("common"))
    spare = F.size("shared") - least_shared(WIDE_SKETCH, percent) + 1
    ranked.where(spare > 0).select("set", "n", "common", spare.alias("of"), F.posexplode(F.slice("shared", 1, spare)).alias("i", "s")).select(
        "set", "n", "common", "s.value", (F.col("i") == F.col("of") - 1).alias("commonest")).write.parquet(f"{folder}/lists")
    lists = spark.read.parquet(f"{folder}/lists")

    links = None

    def components_with(pairs: DataFrame, name: str) -> DataFrame:
        """``set, component`` once the similar ones of ``pairs`` are linked too."""
        nonlocal links
        (
            pairs.join(texts.select(F.col("set").alias("a"), F.col("text").alias("a_text")), "a")
            .join(texts.select(F.col("set").alias("b"), F.col("text").alias("b_text")), "b")
            .mapInArrow(lambda b: _verify(b, shingle, percent), "a long, b long")
            .write.parquet(f"{folder}/{name}")
        )
        new = spark.read.parquet(f"{folder}/{name}")
        links = new if links is None else links.unionByName(new)
        return connected_components(links, "a", "b").withColumnRenamed("vertex", "set")

    # First each document meets a few others of its commonest list, which joins large groups cheaply. The
    # original of many edited copies has most of what they share, and is like them all.
    order = Window.partitionBy("value").orderBy(F.desc("common"), "set")
    leaders = lists.withColumn("place", F.row_number().over(order)).where(F.col("place") <= LEADERS).select(
        "value", F.col("set").alias("other"), F.col("n").alias("other_n"))
    met = lists.where("commonest").join(leaders, "value").where(
        (F.col("set") != F.col("other")) & (F.least("n", "other_n") * 100 >= F.greatest("n", "other_n") * percent))
    parts = components_with(met.select(F.least("set", "other").alias("a"), F.greatest("set", "other").alias("b")).distinct(), "first-links")

    # Then only lists that hold several components can still add links. Long ones are
    # split into parts, and each two parts form a block of bounded size.
    entries = lists.select("set", "value").join(parts, "set", "left").withColumn("component", F.coalesce("component", "set"))
    mixed = entries.groupBy("value").agg(
        F.ceil(F.count("*") / PART).cast("int").alias("parts"), F.min("component").alias("low"), F.max("component").alias("high"),
    ).where("low != high").select("value", "parts")
    # The upper half of a hash keeps the order and tells values apart well enough for an estimate.
    upper = lambda v: F.shiftright(v, 32).cast("int")
    blocks = (
        entries.join(mixed, "value").withColumn("part", F.pmod(F.xxhash64("set"), "parts").cast("int"))
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("set", "component", upper("value").alias("value"), F.xxhash64("value", F.least("part", "with"), F.greatest("part", "with")).alias("block"),
                (F.col("part") <= F.col("with")).alias("first"))
    )
    short = spark.read.parquet(f"{folder}/wide").withColumn("m", F.size("sketch")).select(
        "set", "n", least_shared(WIDE_SKETCH, percent).alias("least"),
        F.transform("sketch", upper).alias("sketch"))
    listed = lists.groupBy("set").agg(F.collect_list(upper("value")).alias("listed"))
    likely = blocks.join(short.join(listed, "set"), "set").repartition("block").sortWithinPartitions("block").mapInArrow(
        lambda b: _compare(b, percent), "a long, b long")
    parts = components_with(likely.distinct(), "more-links")

    member = sketches.select("id", "n", "set").join(parts, "set", "left").withColumn(
        "component", F.coalesce("component", "set"))
    named = member.where("n > 0").groupBy("component").agg(F.min("id").alias("component_id"))
    return (
        member.where("n > 0").join(named, "component")
        .select("id", F.col("n").alias("n_shingles"), "component_id")
        .unionByName(member.where("n = 0").select("id", F.col("n").alias("n_shingles"), F.col("id").alias("component_id")))
        .withColumn("kept", F.col("id").eqNullSafe(F.col("component_id")))
        .withColumnRenamed("id", id_col)
    )


def minhash_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: the size of its shingle set, its group of near copies and whether it is the one to keep."""
    return near_duplicate_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
