"""Command line for the nightly job.

    python -m procurelake run --feeds <dir> --root <dir> [--csv <dir>] [--database <name>]
    python -m procurelake run --feeds <dir> --dry-run

The same module runs under ``spark-submit``; the session is taken from the
submit settings (``getOrCreate``), so master, memory and the shared checkpoint
folder come from the cluster's configuration.
"""

from __future__ import annotations

import argparse
import json
import logging
import sys

from procurelake.plans import pipeline
from procurelake.session import build_session

log = logging.getLogger("procurelake")


def parse_args(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="procurelake", description="Procurement, stock and delivery jobs.")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="run the nightly job")
    run.add_argument("--feeds", required=True, help="folder holding <feed>.parquet for the five feeds")
    run.add_argument("--root", help="folder the run's tables are published under")
    run.add_argument("--csv", help="folder for the CSV exports")
    run.add_argument("--database", help="catalog database whose tables are re-pointed at the new run")
    run.add_argument("--dry-run", action="store_true", help="extract, transform and validate; write nothing")
    args = parser.parse_args(argv)
    if not args.dry_run and not args.root:
        parser.error("--root is required unless --dry-run is given")
    return args


def main(argv: list[str] | None = None) -> dict:
    """Run the command; returns (and prints as JSON) the row counts per table
    and the validation messages."""
    args = parse_args(sys.argv[1:] if argv is None else argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    spark = build_session("procurelake-nightly")
    if args.dry_run:
        counts, issues = pipeline.dry_run(spark, args.feeds)
        summary = {"dry_run": True, "counts": {r.table_name: r.row_count for r in counts.collect()},
                   "issues": issues}
    else:
        if args.database:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {args.database}")
        result = pipeline.run_pipeline(spark, args.feeds, args.root, csv_dir=args.csv, database=args.database)
        summary = {"dry_run": False, "run_id": result.run_id, "counts": result.counts, "issues": result.issues,
                   "seconds": round(result.seconds, 1)}
    print(json.dumps(summary, sort_keys=True))
    return summary


def console() -> int:
    """Console-script entry: run the command, exit 0 when it completes."""
    main()
    return 0
