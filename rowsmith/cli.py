"""Command-line entry points for the batch jobs a scheduler runs.

    python -m rowsmith.cli rfm-scores --input PATH --output PATH [--format csv|parquet] [--line-value]
    python -m rowsmith.cli consolidate-orders --input PATH --output PATH [--feature-mode explode|sum]
    python -m rowsmith.cli lake-load --input PATH --output PATH
    python -m rowsmith.cli snapshot --source-format FMT --source-table NAME --options-file JSON \\
        --warehouse PATH --db DB --schema SCHEMA --table TABLE [--target-format parquet|iceberg]

Every job replaces its output as a whole (or, for the lake load, whole
months), so a scheduler may retry a failed run.  Connection options for the
snapshot are read from a JSON file (for example one a secret store wrote for
this run) and are never printed.
"""

from __future__ import annotations

import argparse
import json

from rowsmith.session import make_session, remove_intermediate


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="rowsmith")
    sub = parser.add_subparsers(dest="job", required=True)

    p = sub.add_parser("rfm-scores", help="score customers from an invoice export")
    p.add_argument("--input", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    p.add_argument("--line-value", action="store_true", help="spend = quantity x unit price")

    p = sub.add_parser("consolidate-orders", help="merge repeated dish lines, write by dish")
    p.add_argument("--input", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--feature-mode", default="explode", choices=["explode", "sum"])

    p = sub.add_parser("lake-load", help="load invoice lines into a month-partitioned table")
    p.add_argument("--input", required=True)
    p.add_argument("--output", required=True)

    p = sub.add_parser("snapshot", help="copy a warehouse table into a lake table")
    p.add_argument("--source-format", required=True)
    p.add_argument("--source-table", required=True)
    p.add_argument("--options-file", help="JSON object of connector options")
    p.add_argument("--warehouse", required=True)
    p.add_argument("--db", required=True)
    p.add_argument("--schema", required=True)
    p.add_argument("--table", required=True)
    p.add_argument("--target-format", default="parquet")

    args = parser.parse_args(argv)
    spark = make_session(f"rowsmith-{args.job}")
    try:
        if args.job == "rfm-scores":
            from rowsmith.plans.invoices import run_rfm_scores

            run_rfm_scores(spark, args.input, args.output, args.format, args.line_value)
        elif args.job == "consolidate-orders":
            from rowsmith.plans.orders import run_consolidation

            run_consolidation(spark, args.input, args.output, args.feature_mode)
        elif args.job == "lake-load":
            from rowsmith.plans.invoices import read_invoice_export
            from rowsmith.plans.lake import load_invoice_months

            load_invoice_months(read_invoice_export(spark, args.input), args.output)
        elif args.job == "snapshot":
            from rowsmith.plans.lake import snapshot_table

            options = {}
            if args.options_file:
                with open(args.options_file, encoding="utf-8") as fh:
                    options = json.load(fh)
            snapshot_table(
                spark,
                args.source_format,
                args.source_table,
                options,
                args.warehouse,
                args.db,
                args.schema,
                args.table,
                args.target_format,
            )
    finally:
        remove_intermediate(spark)
        spark.stop()


if __name__ == "__main__":
    main()
