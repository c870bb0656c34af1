"""The whole live run: export files into both feeds, and both feeds into all report topics.

    python -m delaycast.plans.live all --input FOLDER --out FOLDER --checkpoint FOLDER
    python -m delaycast.plans.live mean-delay --bootstrap-servers HOST:PORT --checkpoint FOLDER

``all`` publishes the raw export files below ``--input`` and runs both jobs on
them. ``mean-delay`` and ``top-causes`` start one job on an existing feed and run
until they are stopped.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from delaycast.config import MEAN_DELAY_HORIZONS, TOP_REASON_HORIZONS, Defaults
from delaycast.operators.ingest import publish_feeds_from_lines
from delaycast.session import run_folder
from delaycast.sources import tables
from delaycast.sources.export import read_export_lines
from delaycast.sources.feeds import read_feed
from delaycast.streaming.reports import mean_delay_reports, read_reports, start_reports, top_reason_reports

_D = Defaults()
TOPICS = [topic for _, _, topic in (*MEAN_DELAY_HORIZONS, *TOP_REASON_HORIZONS)]


def start_job(spark: SparkSession, job: str, checkpoint: str, *, feed: str | None = None, out: str | None = None, bootstrap_servers: str | None = None,
              input_topic: str | None = None, output_topics: list[str] | None = None, **trigger) -> list[StreamingQuery]:
    """One query for each horizon of ``mean-delay`` or ``top-causes``, from the feed's start or the checkpoint on."""
    horizons, reports, default = {
        "mean-delay": (MEAN_DELAY_HORIZONS, mean_delay_reports, _D.delay_topic), "top-causes": (TOP_REASON_HORIZONS, top_reason_reports, _D.reason_topic)}[job]
    messages = read_feed(spark, input_topic or default, bootstrap_servers=bootstrap_servers, path=feed)
    topics = output_topics or [topic for _, _, topic in horizons]
    return [
        start_reports(reports(messages, seconds), topic, checkpoint, bootstrap_servers=bootstrap_servers, out=out, **trigger)
        for (_, seconds, _), topic in zip(horizons, topics, strict=True)]


def run_live_reports(spark: SparkSession, lines: DataFrame, out: str, checkpoint: str, *, bootstrap_servers: str | None = None, days_at_once: int = 730) -> None:
    """Publish both feeds of export ``lines`` in order of event time and report every closed window.

    Messages go out in stretches of ``days_at_once``, each followed by a run of both
    jobs. So no message arrives after its window has closed, whatever the order of
    the lines, and a trigger takes one stretch at most. Only Spark reads and writes
    the folders; any file system will do.
    """
    stretch = F.floor(F.col("key").cast("long") / (days_at_once * 86_400_000)).alias("stretch")
    staged = f"{checkpoint}/messages"
    publish_feeds_from_lines(lines).select("*", stretch).write.partitionBy("stretch").parquet(staged)
    messages = spark.read.parquet(staged)
    feed = None if bootstrap_servers else f"{checkpoint}/feeds"
    for (number,) in messages.select("stretch").distinct().orderBy("stretch").collect():
        part = messages.where(F.col("stretch") == number).select("topic", F.encode("key", "UTF-8").alias("key"), F.encode("value", "UTF-8").alias("value"))
        if bootstrap_servers:
            part.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).save()
        else:
            part.write.mode("append").parquet(feed)
        queries = [
            query for job in ("mean-delay", "top-causes")
            for query in start_job(spark, job, f"{checkpoint}/{job}", feed=feed, out=out, bootstrap_servers=bootstrap_servers, available_now=True)]
        for query in queries:
            query.awaitTermination()


def live_reports_from_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Everything that both live jobs report on the stored export lines: ``topic, window_start, slot, name, value``."""
    folder = run_folder(spark, "live-reports")
    run_live_reports(spark, tables.export_lines(spark, base_dir), f"{folder}/reports", folder)
    return read_reports(spark, f"{folder}/reports", TOPICS)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=["all", "mean-delay", "top-causes"])
    parser.add_argument("--input", help="folder of raw export files, for all")
    parser.add_argument("--feed", help="folder that holds the feed, where there is no broker")
    parser.add_argument("--out", help="folder for report tables, where there is no broker")
    parser.add_argument("--checkpoint", required=True)
    parser.add_argument("--bootstrap-servers")
    parser.add_argument("--input-topic")
    parser.add_argument("--output-topics", nargs="+", help="one for each horizon")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"delaycast-{args.job}").getOrCreate()
    if args.job == "all":
        run_live_reports(spark, read_export_lines(spark, args.input), args.out, args.checkpoint, bootstrap_servers=args.bootstrap_servers)
        return
    start_job(spark, args.job, args.checkpoint, feed=args.feed, out=args.out, bootstrap_servers=args.bootstrap_servers,
              input_topic=args.input_topic, output_topics=args.output_topics)
    spark.streams.awaitAnyTermination()


if __name__ == "__main__":
    main()
