"""delaycast: Spark jobs for school-bus breakdown and delay reports.

The package turns a raw, dirty incident export and the two message feeds
published from it (delays and causes) into typed tables and reports:

* the mean delay per area over 1-, 7- and 30-day tumbling windows;
* the three most frequent causes per time-of-day slot over 1- and 7-day
  windows;

plus ingest, cleaning, auditing, streaming and analysis jobs around them.
Every job is a ``DataFrame -> DataFrame`` function built from built-in Spark
SQL expressions, so Catalyst prunes columns, pushes filters into the Parquet
scan and keeps the work inside whole-stage code generation.

Layout:

* ``functions``  column expressions (local time, durations, slots, formats);
* ``sources``    readers and writers for export files and message feeds;
* ``operators``  table-level jobs (cleaning, windows, ranking, reports, ...);
* ``plans``      end-to-end jobs over a folder of tables, one per report;
* ``streaming``  Structured Streaming jobs and the feed replayer.
"""

from delaycast.config import Defaults

__all__ = ["Defaults"]
