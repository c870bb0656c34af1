"""One name for all spellings of a bus company."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delaycast.operators.cleaning import not_header, present


def company_key(name: Column) -> Column:
    """What the spellings of one company share: its letters and digits in capitals, without a code in brackets at the end.

    A name of which nothing is left keeps its text, after a blank that no other key has.
    """
    words = F.regexp_replace(F.upper(name), "\\([^(]*\\)\\z", "")
    key = F.regexp_replace(words, "[^\\p{L}\\p{Nd}]", "")
    return F.when(key == "", F.concat(F.lit(" "), name)).otherwise(key)


def unify_company_names(rows: DataFrame) -> DataFrame:
    """``raw_company, company, n``: each spelling in the export, the commonest spelling of its company, and its rows.

    Ties go to the spelling that sorts first. Headers and rows without a company are left out.
    """
    spellings = rows.where(not_header() & present("bus_company_name")).groupBy(F.col("bus_company_name").alias("raw_company")).agg(F.count(F.lit(1)).alias("n"))
    same = Window.partitionBy("key").orderBy(F.desc("n"), "raw_company")
    return spellings.withColumn("key", company_key(F.col("raw_company"))).select("raw_company", F.first("raw_company").over(same).alias("company"), "n")
