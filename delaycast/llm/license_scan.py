"""Licence texts and notices in documents, found by rare words at matching distances."""

from __future__ import annotations

import math
import re
from collections import Counter
from functools import reduce
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from delaycast.llm.expressions import let, once

SEPARATORS = "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"

# Label, file and naming phrase of whole licence texts. "gpl" includes its lesser forms.
TEXTS = (
    ("apache", "apache-2", "apache license"),
    ("artistic", "artistic-1", "artistic license"),
    ("bsd", "bsd-3", "source and binary forms"),
    ("cc0", "cc0-1", "creative commons"),
    ("gpl", "gpl-2", "general public license"),
    ("gpl", "gpl-3", "general public license"),
    ("gpl", "lgpl-2.1", "general public license"),
    ("gpl", "lgpl-3", "general public license"),
    ("isc", "isc", "fee is hereby granted"),
    ("mit", "mit", "hereby granted free of charge"),
    ("mpl", "mpl-1.1", "mozilla public license"),
    ("mpl", "mpl-2", "mozilla public license"),
    ("unlicense", "unlicense", "into the public domain"),
)
# Names that licences go by in notices such as "under the terms of the ...".
NAMES = (
    ("apache", "apache license"), ("apache", "apache 2 0 license"), ("artistic", "artistic license"),
    ("bsd", "bsd license"), ("bsd", "bsd 2 clause"), ("bsd", "bsd 3 clause"),
    ("cc-by", "creative commons attribution"), ("cc0", "creative commons zero"), ("cc0", "cc0"),
    ("isc", "isc license"), ("mit", "mit license"), ("mit", "expat license"), ("mpl", "mozilla public license"),
    ("unlicense", "unlicense"), ("zlib", "zlib license"),
)
BEFORE_NAMES = ("under", "under the", "under a", "under an", "terms of the", "conditions of the")
IDENTIFIERS = (
    ("apache", "apache 2 0"), ("artistic", "artistic"), ("bsd", "bsd"), ("cc0", "cc0"), ("gpl", "gpl"), ("gpl", "lgpl"), ("gpl", "agpl"),
    ("isc", "isc"), ("mit", "mit"), ("mpl", "mpl"), ("unlicense", "unlicense"), ("zlib", "zlib"),
)
# Other usual notices; the naming phrase stands in brackets.
NOTICES = (
    ("bsd", "redistribution and use in [source and binary forms] with or without modification are permitted"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without [fee is hereby granted]"),
    ("mit", "permission is [hereby granted free of charge] to any person obtaining a copy of this software"),
    ("unlicense", "this is free and unencumbered software released [into the public domain]"),
    *((label, f"{before} [{name}]") for label, name in NAMES for before in BEFORE_NAMES),
    *((label, f"spdx license [identifier {name}]") for label, name in IDENTIFIERS),
)
# Phrases that count by themselves, and their labels.
PHRASES = (("cc by", "cc-by"), ("general public license", "gpl"), ("all rights reserved", "reserved"))
PASSAGE_WORDS = 40  # texts are looked for in passages of this length, so excerpts and altered copies are found too
RARE_WORDS = 8  # of each notice or passage, by inverse document frequency over all of them


def _passages() -> list[tuple[str, str, list[str], range]]:
    """``label, naming phrase, words, places of the phrase`` of each notice and each passage of the licence texts."""
    found = []
    for label, notice in NOTICES:
        before, phrase, after = re.fullmatch(r"(.*)\[(.*)\](.*)", notice).groups()
        first = len(before.split())
        found.append((label, phrase, [*before.split(), *phrase.split(), *after.split()], range(first, first + len(phrase.split()))))
    for label, name, phrase in TEXTS:
        text = (Path(__file__).parent / "licenses" / f"{name}.txt").read_text(encoding="utf-8")
        words = [w for w in re.split(SEPARATORS, text.lower()) if w]
        parts = max(len(words) // PASSAGE_WORDS, 1)
        edges = [len(words) * i // parts for i in range(parts + 1)]
        found += [(label, phrase, words[a:b], range(0)) for a, b in zip(edges, edges[1:])]
    return found


def template_index() -> list[tuple[int, str, str, str, int, float, bool]]:
    """``template, label, phrase, word, position, weight, named`` of the rarest words of each notice or passage.

    A template's weights add up to 1. A notice has its naming phrase's rarest
    word too, without weight: only with that in place (``named``) does it count.
    """
    passages = _passages()
    count = Counter(w for _, _, words, _ in passages for w in set(words))
    idf = {w: math.log(len(passages) / n) for w, n in count.items()}
    index = []
    for i, (label, phrase, words, inside) in enumerate(passages):
        by_rarity = sorted(range(len(words)), key=lambda p: (-idf[words[p]], p))
        rare = [p for p in by_rarity if p not in inside][:RARE_WORDS]
        # Common words would make every text a candidate.
        rare = [p for p in rare if idf[words[p]] * 2 >= idf[words[rare[0]]]]
        total = sum(idf[words[p]] for p in rare)
        index += [(i, label, phrase, words[p], p, idf[words[p]] / total, not inside) for p in rare]
        index += [(i, label, phrase, words[p], p, 0.0, True) for p in by_rarity if p in inside][:1]
    return index


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _places(phrase: str, text: Column, hits: Column) -> Column:
    """Word positions at which ``phrase`` starts."""
    words = phrase.split()
    here = lambda h: reduce(Column.__and__, (F.get(text, h.at + i) == word for i, word in enumerate(words)))
    return F.transform(F.filter(hits, here), lambda h: h.at)


def find_licenses(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, n_words, places, base_labels, labels, score`` of every document.

    ``places`` are the word positions of known phrases, ``base_labels`` the
    labels of those phrases. ``labels`` also has every licence whose naming
    phrase stands in the text while at least half of the rarest words of one of
    its notices or passages, by weight, stand at the distances they have there;
    ``score`` is the largest such weight, or 1 if a phrase stands there.

    Words are runs of letters, digits and non-ASCII characters, A-Z in lower
    case. A null or empty text has none and scores 0. Each row gets
    a result of its own, also where ids repeat or are null. Other columns are ignored.
    """
    spark = documents.sparkSession
    index = template_index()
    names = sorted({phrase for _, _, phrase, *_ in index})
    # A naming phrase is looked for only where its longest word stands.
    wanted = sorted({max(name.split(), key=len) for name in names} | {w for p, _ in PHRASES for w in p.split()[:1]})
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.filter(F.split(_lower(text), SEPARATORS), lambda w: w != "")
    found_in = lambda words: F.filter(
        F.transform(words, lambda w, i: F.when(w.isin(wanted), F.struct(w.alias("word"), i.alias("at")))), lambda h: h.isNotNull())
    read = lambda words, hits: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.struct(*(_places(p, words, hits).alias(label) for p, label in PHRASES)).alias("base"),
        F.when(F.size(hits) > 0, F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))).alias("line"))
    places = documents.select(
        F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("key"),
        once(let(words, lambda words: let(found_in(words), lambda hits: read(words, hits)))).alias("read"),
    ).select("id", "key", "read.*")
    # Few documents have a naming phrase, so only their words are compared.
    verified = F.array(*(F.contains("line", F.lit(f" {m} ")) for m in names))
    postings = F.broadcast(spark.createDataFrame(
        [(i, label, names.index(phrase), *rest) for i, label, phrase, *rest in index],
        "template int, label string, name int, word string, position int, weight double, named boolean"))
    best = (
        places.where("line is not null").select("key", "line", once(verified).alias("verified"))
        .where(F.exists("verified", lambda v: v))
        .select("key", "verified", F.posexplode(F.split("line", " ")).alias("at", "found_word"))
        .join(postings, F.col("found_word") == F.col("word"))
        .where(F.get("verified", F.col("name")))
        .select("key", "template", "label", (F.col("at") - F.col("position")).alias("shift"), "position", "weight", "named").distinct()
        .groupBy("key", "template", "label", "shift").agg(F.least(F.sum("weight"), F.lit(1.0)).alias("score"), F.max("named").alias("named"))
        .where("named and score >= 0.5")
        .groupBy("key").agg(F.max("score").alias("score"), F.collect_set("label").alias("found"))
    )
    base = F.filter(F.array(*(F.when(F.size(F.col("base")[label]) > 0, F.lit(label)) for _, label in PHRASES)), lambda x: x.isNotNull())
    found = F.coalesce("found", F.array().cast("array<string>"))
    all_places = F.concat(*(F.col("base")[label] for _, label in PHRASES))
    return places.drop("line").join(best, "key", "left").select(
        F.col("id").alias(id_col), "n_words", all_places.alias("places"),
        F.array_sort(base).alias("base_labels"), F.array_sort(F.array_distinct(F.concat(base, found))).alias("labels"),
        F.when(F.size(base) > 0, F.lit(1.0)).otherwise(F.coalesce("score", F.lit(0.0))).alias("score"))


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: places of licence phrases, the labels they and the notices give, and a score."""
    return find_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet")).select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places").cast("long").alias("first_word"), F.array_max("places").cast("long").alias("last_word"),
        F.array_join("base_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score")
