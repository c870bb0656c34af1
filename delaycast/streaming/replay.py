"""Replaying a stored feed through a live job, one period of arrival time per trigger.

History kept in the message envelope can be pushed through the same
Structured Streaming job that serves the live feed, to backfill its reports
or to check them. A file stream with ``maxFilesPerTrigger = 1`` takes files in
order of modification time, so the replay stages:

* the messages of each period (a UTC day by default) of message timestamps,
  as a fixed number of files per trigger, and
* after each period, as many empty "tick" files. Spark filters late rows with the
  watermark of the batch before, so the empty batch makes the watermark reached
  by one period apply to the whole of the next period, as it does when a live
  trigger ends with the period, and emits the windows that period closed.

The periods are written by one Spark job, each by several tasks when large. Ordering and releasing the staged
files uses file-system renames and modification times, so the staging folder
must be a POSIX path (a local or mounted shared folder).
"""

from __future__ import annotations

import math
import os
import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaycast.session import posix_path


def _parquet_files(folder: str) -> list[str]:
    return sorted(
        os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".parquet") and not f.startswith(".")
    )


class FeedReplay:
    """A stored table staged for replay below ``root``; see the module docstring.

    Rows are grouped by ``group`` (by default the UTC day of ``timestamp``).
    Every group becomes exactly ``files_per_trigger`` files (short groups are
    padded with empty files), followed, when ``ticks`` is set, by as many empty
    files; a file stream reading ``feed_path`` with ``maxFilesPerTrigger =
    files_per_trigger`` then takes one group per trigger. A group is written by
    up to ``files_per_trigger`` tasks, sized from the largest group so no file
    holds more than about ``rows_per_file`` rows. ``release(n)`` moves the
    first ``n`` groups into the feed folder; releasing in steps and running
    the job after each step is a stop and restart between groups.
    """

    def __init__(
        self,
        rows: DataFrame,
        root: str,
        *,
        group: Column | None = None,
        ticks: bool = True,
        period_seconds: int = 86_400,
        rows_per_file: int = 2_000_000,
    ):
        self.root = posix_path(root).rstrip("/")
        self.staged = f"{self.root}/staged"
        self.feed_dir = f"{self.root}/feed"
        os.makedirs(self.feed_dir, exist_ok=True)
        if group is None:
            group = F.floor(F.unix_seconds("timestamp") / period_seconds).cast("long")
        grouped = rows.withColumn("_group", group.cast("string"))
        # One row per group: a bounded summary.
        largest = grouped.groupBy("_group").count().agg(F.max("count")).first()[0] or 0
        k = max(1, math.ceil(largest / rows_per_file))
        self.files_per_trigger = k
        spread = F.pmod(F.xxhash64(*[F.col(c) for c in rows.columns]), F.lit(k))
        (
            grouped.withColumn("_part", spread)
            .repartition("_group", "_part")
            .drop("_part")
            .write.mode("errorifexists")
            .partitionBy("_group")
            .parquet(self.staged)
        )
        empty_dir = f"{self.root}/empty"
        rows.limit(0).coalesce(1).write.parquet(empty_dir)
        empty_file = _parquet_files(empty_dir)[0]

        names = [d.split("=", 1)[1] for d in os.listdir(self.staged) if d.startswith("_group=")]
        numeric = all(n.lstrip("-").isdigit() for n in names)
        names.sort(key=(lambda n: int(n)) if numeric else None)
        slots = 2 * k if ticks else k
        base = int(time.time()) - slots * len(names) - 60
        pad = 0
        # Each entry: (staged file, name in the feed folder, modification time).
        self.entries: list[list[tuple[str, str, int]]] = []
        for i, name in enumerate(names):
            files = _parquet_files(f"{self.staged}/_group={name}")
            while len(files) < slots:
                pad += 1
                copy = f"{self.staged}/empty-{pad:09d}.parquet"
                with open(empty_file, "rb") as src, open(copy, "wb") as dst:
                    dst.write(src.read())
                files.append(copy)
            entry = [(f, f"{i:07d}-{j:04d}.parquet", base + slots * i + j) for j, f in enumerate(files)]
            for f, _, mtime in entry:
                os.utime(f, (mtime, mtime))
            self.entries.append(entry)
        self.released = 0

    @property
    def n_groups(self) -> int:
        return len(self.entries)

    @property
    def feed_path(self) -> str:
        return self.feed_dir

    def release(self, upto: int | None = None) -> None:
        """Move groups ``[released, upto)`` (all remaining by default) into the feed folder."""
        end = self.n_groups if upto is None else min(upto, self.n_groups)
        for i in range(self.released, end):
            for staged, name, _ in self.entries[i]:
                os.rename(staged, f"{self.feed_dir}/{name}")
        self.released = max(self.released, end)
