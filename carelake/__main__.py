"""Command line for the jobs.

    python -m carelake rebuild --exports DIR --warehouse DIR [--csv]
    python -m carelake incremental --exports DIR --warehouse DIR [--csv] [--max-batches N]
    python -m carelake report NAME --exports DIR [--out DIR]
    python -m carelake report NAME --warehouse DIR [--out DIR]

``--exports`` is a folder of export tables (``{source}.parquet`` with
``source_file``), or of CSV files with ``--csv``. Reports read the export tables,
or the tables of a warehouse built by ``rebuild`` or ``incremental``; with ``--out`` the result is
written as Parquet, otherwise shown.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession

from carelake.plans import jobs, queries
from carelake.plans.incremental import IncrementalLoad
from carelake.plans.rebuild import rebuild
from carelake.session import input_size, size_for_input
from carelake.sources import csv_exports


def find_report(name: str):
    """The report function of that name, or None."""
    found = getattr(queries, name, None)
    return found if not name.startswith("_") and getattr(found, "__module__", None) == queries.__name__ else None


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="carelake")
    sub = parser.add_subparsers(dest="command", required=True)
    rb = sub.add_parser("rebuild")
    rb.add_argument("--exports", required=True)
    rb.add_argument("--warehouse", required=True)
    rb.add_argument("--csv", action="store_true")
    inc = sub.add_parser("incremental")
    inc.add_argument("--exports", required=True)
    inc.add_argument("--warehouse", required=True)
    inc.add_argument("--max-batches", type=int)
    inc.add_argument("--csv", action="store_true")
    rep = sub.add_parser("report")
    rep.add_argument("name")
    rep.add_argument("--exports")
    rep.add_argument("--warehouse")
    rep.add_argument("--out")
    args = parser.parse_args(argv)
    if args.command == "report" and not find_report(args.name):
        parser.error(f"there is no report named {args.name}")
    if args.command == "report" and not (args.warehouse or args.exports):
        parser.error("name the folder to read with --exports or --warehouse")

    spark = (
        SparkSession.builder.appName(f"carelake-{args.command}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    if args.exports:
        size_for_input(spark, input_size(spark, [args.exports]))
    if args.command == "rebuild":
        raw, rejected = (csv_exports.read_csv_exports(spark, args.exports)[:2] if args.csv else (jobs.read_exports(spark, args.exports), []))
        report = rebuild(spark, raw, args.warehouse, rejected_files=rejected)
        print(json.dumps({"tables": report.tables, "failures": report.failures}))
    elif args.command == "incremental":
        load = IncrementalLoad(spark, args.warehouse)
        if args.csv:
            loaded, rejected = load.run_csv(args.exports, args.max_batches)
        else:
            loaded, rejected = load.run(jobs.read_exports(spark, args.exports), args.max_batches), []
        print(json.dumps({"batches_loaded": loaded, "rejected_files": rejected}))
    else:
        df = find_report(args.name)(spark, args.warehouse or args.exports)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(50, truncate=False)
            if (rows := df.count()) > 50:
                print(f"50 of {rows} rows; write all of them with --out")


if __name__ == "__main__":
    main()
