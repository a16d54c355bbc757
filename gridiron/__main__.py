"""Run one job from the command line.

    python -m gridiron plans.leaderboards.position_leaderboards /data/nfl --show 20
    spark-submit --py-files gridiron.zip -m gridiron plans.report.performance_report /data/nfl --write /out/report

The job is named by its module path under ``gridiron``; extra ``name=value``
arguments become keyword parameters (values read as JSON when they parse,
else as text).  The result is shown, or written as Parquet with ``--write``.
"""

from __future__ import annotations

import argparse
import importlib
import json

from pyspark.sql import SparkSession


def _value(text: str):
    try:
        return json.loads(text)
    except ValueError:
        return text


def main(argv: list[str] | None = None) -> None:
    """Parse the command line, run the job, then show or write its result."""
    parser = argparse.ArgumentParser(prog="python -m gridiron", description="Run one gridiron job.")
    parser.add_argument("job", help="module path and function, e.g. plans.report.performance_report")
    parser.add_argument("root", help="folder holding <table>.parquet for each input table")
    parser.add_argument("params", nargs="*", help="job parameters as name=value")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--write", help="write the result as Parquet to this folder instead of showing it")
    args = parser.parse_args(argv)

    module, _, name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"gridiron.{module}"), name)
    params = dict(p.split("=", 1) for p in args.params)
    spark = SparkSession.builder.appName(f"gridiron {args.job}").getOrCreate()
    result = job(spark, args.root, **{k: _value(v) for k, v in params.items()})
    if args.write:
        result.write.mode("overwrite").parquet(args.write)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
