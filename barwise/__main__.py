"""Command-line entry points for the batch jobs.

    spark-submit --py-files barwise.zip -m barwise returns-job \\
        --history s3://bucket/deliveries/price_history.parquet --out s3://bucket/reports/returns

    spark-submit ... -m barwise volume-job \\
        --report-csv s3://bucket/reports/returns/report_csv \\
        --profiles s3://bucket/deliveries/company_profiles.parquet --out s3://bucket/reports/volume

The session comes from the submitting environment (master, memory,
``spark.checkpoint.dir``); nothing here fixes a master or a local path.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from barwise.plans.jobs import ReturnsJobOutputs, VolumeJobOutputs, run_returns_job, run_volume_job
from barwise.session import ensure_checkpoint_dir


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="barwise")
    sub = parser.add_subparsers(dest="job", required=True)
    ret = sub.add_parser("returns-job", help="typed bars, returns, reports and exports")
    ret.add_argument("--history", required=True, help="raw bar delivery")
    ret.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    ret.add_argument("--out", required=True, help="folder for the three exports")
    vol = sub.add_parser("volume-job", help="volume reports from the ticker-day report hand-off")
    vol.add_argument("--report-csv", required=True, help="CSV written by returns-job")
    vol.add_argument("--profiles", required=True, help="company profile table (Parquet)")
    vol.add_argument("--out", required=True, help="folder for the side reports")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"barwise-{args.job}").getOrCreate()
    ensure_checkpoint_dir(spark)
    if args.job == "returns-job":
        base = args.out.rstrip("/")
        outputs = ReturnsJobOutputs(f"{base}/summary_parquet", f"{base}/summary_json",
                                    f"{base}/report_csv")
        result = run_returns_job(spark, args.history, outputs, args.format)
        print(f"ticker-day report rows: {result.report_csv.count()}")
    else:
        result = run_volume_job(spark, args.report_csv, args.profiles, VolumeJobOutputs(args.out))
        for name, df in result.items():
            print(f"{name}: {df.count()} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
