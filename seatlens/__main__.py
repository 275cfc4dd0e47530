"""Command line for the load and audit jobs, for spark-submit or python -m.

    python -m seatlens load  --source /landing/licences --database licences
    python -m seatlens audit --database licences --reports /reports [--source /landing/licences]
                             [--single-line]
    python -m seatlens views --database licences

Sources are `<source>/<table>.csv` for employees, subscriptions, usage_logs
and historical_usage_logs.  The report rules come from the environment
(LOW_USAGE_THRESHOLD, INACTIVITY_THRESHOLD_DAYS, WASTE_LABEL_*).
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import SparkSession

from seatlens.plans.bi_views import publish_views, view_row_counts
from seatlens.plans.jobs import audit_job, load_job
from seatlens.rules import AuditRules


def parse_args(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="seatlens", description="Software-seat spend audit on Spark")
    sub = parser.add_subparsers(dest="command", required=True)
    load = sub.add_parser("load", help="validate the CSV sources, store the tables, publish the BI views")
    load.add_argument("--source", required=True)
    load.add_argument("--database", required=True)
    audit = sub.add_parser("audit", help="classify seats and publish the three reports")
    audit.add_argument("--database", required=True)
    audit.add_argument("--reports", required=True)
    audit.add_argument("--source", help="load these CSV sources first")
    for command in (load, audit):
        command.add_argument(
            "--single-line",
            action="store_true",
            help="no field of the sources holds a line break, so large files are read in parallel",
        )
    views = sub.add_parser("views", help="publish the BI views over the stored tables")
    views.add_argument("--database", required=True)
    return parser.parse_args(argv)


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(message)s")
    spark = spark or SparkSession.builder.appName(f"seatlens-{args.command}").getOrCreate()
    if args.command == "load":
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{args.database}`")
        load_job(spark, args.source, args.database, multi_line=not args.single_line).reconciliation.show(truncate=False)
    elif args.command == "audit":
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{args.database}`")
        result = audit_job(
            spark,
            args.database,
            args.reports,
            AuditRules.from_env(),
            source_folder=args.source,
            multi_line=not args.single_line,
        )
        result.summary.show(truncate=False)
        for report in result.reports:
            logging.getLogger("seatlens").info("published %s (%d rows)", report.path, report.rows)
    else:
        publish_views(spark, args.database)
        view_row_counts(spark, args.database).show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
