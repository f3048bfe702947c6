"""Command line: run the batch jobs from a raw folder into a target folder.

    python -m paddock all --raw RAW --target TARGET [--layout text|parquet] [--overwrite]
    python -m paddock resume --raw RAW --target TARGET
    python -m paddock ingest circuits --raw RAW --target TARGET
    python -m paddock race-results --raw RAW --target TARGET
    python -m paddock driver-standings --target TARGET
    python -m paddock constructor-standings --target TARGET

Processed tables go to TARGET/processed/<table>, the wide results table and
the standings to TARGET/presentation/<table>.  ``all`` and ``resume`` print
one line per written table with its row count.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import functions as F

from paddock.plans import jobs
from paddock.plans.ingest import BY_FEED, read_processed, run_ingest
from paddock.plans.results import wide_results
from paddock.plans.standings import DRIVER_KEYS, TEAM_KEYS, standings
from paddock.session import build_session
from paddock.sources import files


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="paddock", description=__doc__.split("\n")[0])
    parser.add_argument("--master", default=None, help="Spark master (default: the launcher's)")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("all", "resume", "race-results"):
        p = sub.add_parser(name)
        p.add_argument("--raw", required=True)
        p.add_argument("--target", required=True)
        p.add_argument("--layout", default="parquet", choices=["parquet", "text"])
        if name == "all":
            p.add_argument("--overwrite", action="store_true", help="replace the tables of an earlier run")
    p = sub.add_parser("ingest")
    p.add_argument("feed", choices=sorted(BY_FEED))
    p.add_argument("--raw", required=True)
    p.add_argument("--target", required=True)
    p.add_argument("--layout", default="parquet", choices=["parquet", "text"])
    p.add_argument("--overwrite", action="store_true",
                   help="rewrite a create-only table (qualifying) that already exists")
    for name in ("driver-standings", "constructor-standings"):
        sub.add_parser(name).add_argument("--target", required=True)
    return parser


def main(argv: list[str] | None = None, spark=None) -> int:
    """Parse ``argv`` and run the chosen job; ``spark`` defaults to a new session."""
    args = _parser().parse_args(argv)
    if spark is None:
        spark = build_session(args.master) if args.master else build_session()
    target = args.target.rstrip("/")
    if args.command in ("all", "resume"):
        counts = jobs.run_into(spark, args.raw, target, layout=args.layout,
                               resume=args.command == "resume",
                               overwrite=getattr(args, "overwrite", False))
        for row in counts.collect():
            print(f"{row.table_name}\t{row.row_count}")
    elif args.command == "ingest":
        run_ingest(spark, args.raw, args.feed, f"{target}/processed", args.layout,
                   mode="overwrite" if args.overwrite else None)
    elif args.command == "race-results":
        tables = {t: read_processed(spark, jobs.table_path(target, t), t)
                  for t in ("results", "races", "circuits", "drivers", "constructor")}
        wide = wide_results(tables["results"], tables["races"], tables["circuits"],
                            tables["drivers"], tables["constructor"])
        files.write_parquet(wide.withColumn("created_date", F.current_timestamp()),
                            jobs.table_path(target, "final_results"))
    else:
        keys = DRIVER_KEYS if args.command == "driver-standings" else TEAM_KEYS
        table = args.command.replace("-", "_")
        final = files.read_parquet(spark, jobs.table_path(target, "final_results"))
        files.write_parquet(standings(final, keys), jobs.table_path(target, table))
    return 0


if __name__ == "__main__":
    sys.exit(main())
