"""Command line: ``python -m tripmart <command> ...`` (or through ``spark-submit``).

    rebuild  --trips PATH --warehouse ROOT   full rebuild from a trip table
    reload   --trips PATH --warehouse ROOT   replace the files delivered in PATH
    answers  --warehouse ROOT                print the answers to the four questions

PATH is a Parquet table of trip rows with a ``source_file`` column; ROOT is
the warehouse folder.  The Spark session comes from the usual configuration
(``spark-submit`` options or ``spark-defaults.conf``).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tripmart.plans import loads
from tripmart.plans.warehouse import Warehouse
from tripmart.sources.trips import read_trip_table


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tripmart", description="Monthly trip warehouse on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("rebuild", "reload"):
        p = sub.add_parser(name)
        p.add_argument("--trips", required=True, help="Parquet table of delivered trip rows")
        p.add_argument("--warehouse", required=True, help="warehouse root folder")
    p = sub.add_parser("answers")
    p.add_argument("--warehouse", required=True, help="warehouse root folder")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"tripmart-{args.command}").getOrCreate()
    wh = Warehouse(args.warehouse)
    if args.command == "rebuild":
        loads.full_rebuild(spark, read_trip_table(spark, args.trips), wh).orderBy("source_file").show(100, False)
    elif args.command == "reload":
        files = loads.reload_files(spark, read_trip_table(spark, args.trips), wh)
        print("reloaded:", ", ".join(files))
    else:
        for name, df in loads.answers(spark, wh).items():
            print(f"== {name}")
            df.show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
