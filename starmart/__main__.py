"""Run one job from the command line.

    spark-submit --py-files starmart.zip -m starmart JOB EXPORT_DIR [--output PATH] [--format parquet|csv]
    python -m starmart fact_events /data/exports/2024-06-30 --output /data/out/fact

Tables of the export folder are Parquet or CSV.  Without ``--output`` the first rows are shown.  ``--list`` prints the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from starmart import jobs


def available() -> dict[str, object]:
    """Job name -> function of (spark, export folder)."""
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        if list(inspect.signature(fn).parameters)[:2] == ["spark", "source_dir"]:
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="starmart", description="Run a starmart job over an export folder.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("export_dir", nargs="?")
    parser.add_argument("--output", help="where to write the result (a new folder)")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--warehouse", help="folder in which a load stores its tables")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    table = available()
    if args.list or not args.job:
        for name, fn in sorted(table.items()):
            print(f"{name:40s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in table or not args.export_dir:
        parser.error(f"unknown job or missing export folder: {args.job}")
    spark = SparkSession.builder.appName(f"starmart-{args.job}").getOrCreate()
    if args.warehouse and "warehouse" not in inspect.signature(table[args.job]).parameters:
        parser.error(f"{args.job} stores no tables")
    result = table[args.job](spark, args.export_dir, *([args.warehouse] if args.warehouse else []))
    if args.output:
        writer = result.write.format(args.format).mode("errorifexists")
        if args.format == "csv":
            writer = writer.option("header", True)
        writer.save(args.output)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
