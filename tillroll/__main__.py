"""Run one job from the command line.

    spark-submit --py-files tillroll.zip -m tillroll JOB TABLES_DIR [--out PATH] [--format csv|parquet]
    python -m tillroll JOB TABLES_DIR [--out PATH] [--format csv|parquet]

Without --out the first rows are shown; with it the result is written, as a
single-file CSV report (``--format csv``) or as Parquet.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from tillroll import jobs
from tillroll.sinks.reports import write_report


def _job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tillroll", description="Run one tillroll job.")
    parser.add_argument("job", choices=_job_names())
    parser.add_argument("tables_dir", help="folder holding invoice_lines, export_files, retail_archives")
    parser.add_argument("--out", help="where to write the result")
    parser.add_argument("--format", choices=["csv", "parquet"], default="parquet")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"tillroll-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.tables_dir)
    if args.out is None:
        result.show(20, truncate=False)
    elif args.format == "csv":
        root, _, name = args.out.rstrip("/").rpartition("/")
        write_report(result, root or ".", name)
    else:
        result.write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
