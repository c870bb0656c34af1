"""Run one job over a folder of stored tables and write its result as Parquet.

Usage: ``python -m delaycast JOB BASE_DIR OUT_PATH`` (``--list`` prints the jobs).
The session comes from ``SparkSession.builder``, so ``spark-submit`` options
and ``spark.checkpoint.dir`` apply as usual.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from delaycast.plans import analysis, batch, continuous


def jobs() -> dict:
    """Every end-to-end job taking ``(spark, base_dir)``, by name."""
    found = {}
    for module in (batch, analysis, continuous):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:2] == ["spark", "base_dir"] and sig.return_annotation in ("DataFrame",):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m delaycast", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("base_dir", nargs="?")
    parser.add_argument("out_path", nargs="?")
    parser.add_argument("--list", action="store_true", help="print the job names")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        print("\n".join(sorted(available)))
        return 0
    if not (args.job and args.base_dir and args.out_path) or args.job not in available:
        parser.error(f"need JOB BASE_DIR OUT_PATH with JOB one of: {', '.join(sorted(available))}")
    spark = SparkSession.builder.appName(f"delaycast-{args.job}").getOrCreate()
    available[args.job](spark, args.base_dir).write.mode("errorifexists").parquet(args.out_path)
    return 0


if __name__ == "__main__":
    sys.exit(main())
