"""Plan and invariance checks for the headline jobs."""

from __future__ import annotations

import pytest

from delaycast.config import MEAN_DELAY_HORIZONS
from delaycast.operators.windows import horizon_means
from delaycast.plans import batch
from delaycast.sources import feeds
from tests.compare import spark_rows

HEADLINE = [
    batch.mean_delay_horizons_table,
    batch.delay_report,
    batch.export_mean_delay,
    batch.top_reasons_horizons_table,
    batch.reason_report,
    batch.export_top_reasons,
    batch.normalize_durations,
    batch.publish_delay_feed,
    batch.decode_delay_feed,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", HEADLINE, ids=[j.__name__ for j in HEADLINE])
def test_no_python_and_no_single_partition_exchange(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "SinglePartition" not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(batch.mean_delay_day(spark, sf001))
    assert "ReadSchema: struct<value:binary>" in plan or "struct<value:binary>" in plan


def _means(df):
    events = feeds.decode_delay_feed(df).select("event_ts", "area", "delay_min")
    return horizon_means(events, [(n, s) for n, s, _ in MEAN_DELAY_HORIZONS])


def _zone_free(df):
    from pyspark.sql import functions as F

    return df.withColumn("window_start", F.unix_micros("window_start"))


@pytest.mark.parametrize("table,build", [("delay_messages", _means)])
def test_results_ignore_partitioning_order_and_session_zone(spark, sf001, table, build):
    df = spark.read.parquet(f"{sf001}/{table}.parquet")
    base = spark_rows(_zone_free(build(df)))
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
        moved = spark_rows(_zone_free(build(df.repartition(13).orderBy("value", ascending=False))))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    again = spark_rows(_zone_free(build(df.repartition(3).orderBy("offset"))))
    assert base == moved == again


@pytest.mark.parametrize("decode", [feeds.decode_delay_feed, feeds.decode_reason_feed])
def test_each_message_time_is_parsed_once(spark, sf001, decode):
    plan = _plan(decode(spark.read.parquet(f"{sf001}/delay_messages.parquet")))
    assert plan.count("try_to_timestamp") == 1
