"""Run one job from the command line and save or show its result.

    spark-submit --py-files commitlens.zip -m commitlens analysis.top_committers \
        s3://bucket/history --param k=10 --output s3://bucket/reports/top

``JOB`` is ``<module>.<function>`` of ``commitlens.plans`` (for example
``analysis.heatmap_matrix``, ``ingest.ingest_commits``).  ``--param`` values
are passed as keyword arguments (integers when they look like integers).
Without ``--output`` the first rows are printed.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

MODULES = ("analysis", "records", "pages", "raw", "views", "roundtrip", "ingest")


def _value(text: str):
    try:
        return int(text)
    except ValueError:
        return text


def resolve(job: str):
    module, _, name = job.partition(".")
    if module not in MODULES or not name or name.startswith("_"):
        raise SystemExit(f"unknown job {job!r}; use <module>.<function> with module one of {', '.join(MODULES)}")
    fn = getattr(importlib.import_module(f"commitlens.plans.{module}"), name, None)
    if fn is None or not callable(fn):
        raise SystemExit(f"unknown job {job!r}")
    return fn


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="commitlens", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--param", action="append", default=[], help="name=value, repeatable")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --output")
    args = parser.parse_args(argv)
    params = dict(p.split("=", 1) for p in args.param)
    fn = resolve(args.job)
    spark = SparkSession.builder.appName(f"commitlens {args.job}").getOrCreate()
    result = fn(spark, args.data_dir, **{k: _value(v) for k, v in params.items()})
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
