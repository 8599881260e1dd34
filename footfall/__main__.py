"""Command line: ``python -m footfall COMMAND ...``.

Commands:

- ``rollups``: the batch job. Reads daily log CSV files (a folder or glob) and
  the watchlist CSV, writes the quarantine, the hourly byte series and the
  hourly, daily and monthly rollups under ``--store``.
- ``directory``: reads the name lookup file and replaces the stored directory.
- ``ingest``: merges daily log files not yet ingested into a rollup store.
- ``top``: the ranking of a range from the stored rollups and directory.
- ``report``: any named report over a folder of landed Parquet tables.
"""

from __future__ import annotations

import argparse
import sys

from footfall.functions.sketch import DEFAULT_LG_K
from footfall.session import build_session


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="python -m footfall")
    p.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default from the environment")
    sub = p.add_subparsers(dest="command", required=True)

    r = sub.add_parser("rollups", help="build all rollups from daily log files")
    r.add_argument("--logs", required=True, help="folder or glob of logYYYYMMDD.csv files")
    r.add_argument("--watchlist", required=True, help="watched-companies CSV file")
    r.add_argument("--store", required=True, help="output folder of the rollup store")
    r.add_argument("--lg-k", type=int, default=DEFAULT_LG_K, help="log2 of the sketch register count")
    r.add_argument("--align", choices=["nearest", "floor"], default="nearest")
    r.add_argument("--strict", action="store_true", help="stop on the first invalid line instead of quarantining it")

    d = sub.add_parser("directory", help="replace the stored company directory")
    d.add_argument("--lookup", required=True, help="ISO-8859-1 lookup file of NAME:CIK: lines")
    d.add_argument("--store", required=True)

    i = sub.add_parser("ingest", help="merge new daily files into a rollup store")
    i.add_argument("--logs", required=True)
    i.add_argument("--watchlist", required=True)
    i.add_argument("--store", required=True)

    t = sub.add_parser("top", help="top companies of a range from stored tables")
    t.add_argument("--store", required=True, help="rollup store written by 'rollups' or 'ingest'")
    t.add_argument("--directory", required=True, help="folder written by 'directory'")
    t.add_argument("--start", required=True, help="YYYY-MM-DD HH:MM")
    t.add_argument("--end", required=True, help="YYYY-MM-DD HH:MM")
    t.add_argument("-k", type=int, default=10)

    q = sub.add_parser("report", help="run a named report over landed Parquet tables")
    q.add_argument("name")
    q.add_argument("--tables", required=True, help="folder with access_log, watchlist, cik_lookup, ui_requests")
    q.add_argument("--out", default=None, help="write the result as Parquet here instead of printing")
    q.add_argument("--show", type=int, default=20)
    return p


def main(argv: list | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session(master=args.master)
    if args.command == "rollups":
        from footfall.plans.rollup_job import run_rollup_job
        from footfall.sources.access_log import read_log_files
        from footfall.sources.watchlist import read_watchlist_file

        counts = run_rollup_job(
            read_log_files(spark, args.logs), read_watchlist_file(spark, args.watchlist), args.store,
            lg_k=args.lg_k, align=args.align, on_bad="fail" if args.strict else "drop",
        )
        counts.show()
    elif args.command == "directory":
        from footfall.plans.rollup_job import run_directory_job
        from footfall.sources.lookup import read_lookup_file

        print(run_directory_job(read_lookup_file(spark, args.lookup), args.store).count(), "companies")
    elif args.command == "ingest":
        from footfall.plans.ingest import ingest_daily_files
        from footfall.sources.access_log import read_log_files
        from footfall.sources.watchlist import load_watchlist, read_watchlist_file

        done = ingest_daily_files(spark, read_log_files(spark, args.logs), load_watchlist(read_watchlist_file(spark, args.watchlist)), args.store)
        print(f"ingested {len(done)} files")
    elif args.command == "top":
        from footfall.operators.popularity import top_companies
        from footfall.sources import rollup_store, store

        rollups = rollup_store.read_rollups(spark, args.store, args.start, args.end)
        directory = store.read_table(spark, args.directory, "company_directory")
        top_companies(rollups, directory, args.start, args.end, args.k).show(truncate=False)
    elif args.command == "report":
        from footfall.plans import reports

        fn = getattr(reports, f"{args.name}_report", None)
        if fn is None:
            print(f"unknown report {args.name!r}", file=sys.stderr)
            return 2
        df = fn(spark, args.tables)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
