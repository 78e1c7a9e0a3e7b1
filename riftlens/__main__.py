"""Run one query or job from the command line.

    python -m riftlens champions.best_champions /data/tables --out /data/out/best
    python -m riftlens jobs.run_hourly_match_ingest /data/tables --show 20

The first argument names a function of ``riftlens.plans`` (module.function)
that takes a session and the folder of stored tables.  The result is written
as Parquet to ``--out`` (a new folder), or its first rows are shown.
"""

from __future__ import annotations

import argparse
import importlib

from riftlens.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m riftlens", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("query", help="module.function under riftlens.plans")
    parser.add_argument("tables", help="folder holding <table>.parquet datasets")
    parser.add_argument("--out", help="write the result here as Parquet (must not exist)")
    parser.add_argument("--show", type=int, default=20, help="rows to show without --out")
    parser.add_argument("--master", help="Spark master; leave unset under spark-submit")
    args = parser.parse_args(argv)

    module, _, name = args.query.rpartition(".")
    fn = getattr(importlib.import_module(f"riftlens.plans.{module}"), name)
    spark = build_session("riftlens-cli", master=args.master)
    result = fn(spark, args.tables)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
