"""Command line: ``python -m ledgerlane <command> ...`` (run it with spark-submit).

Commands:

* ``clean``   - the cleaning job for one tenant's catalog table.
* ``landing`` - archive and stage the current landing files of tenants.
* ``job``     - run a query-style job over a folder of tables and write the
  result as Parquet.
"""

from __future__ import annotations

import argparse
import json
import sys
from datetime import datetime

from pyspark.sql import SparkSession

from ledgerlane.plans import cleaning, delivery, erp, extracts, objects, reports, requests

MODULES = (cleaning, delivery, erp, extracts, objects, reports, requests)


def job_names() -> dict:
    """Query-style jobs: public functions of the plan modules taking (spark, root)."""
    import inspect
    out = {}
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"] and all(
                    p.default is not inspect.Parameter.empty
                    for p in list(inspect.signature(fn).parameters.values())[2:]):
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    ap = argparse.ArgumentParser(prog="ledgerlane")
    sub = ap.add_subparsers(dest="command", required=True)
    c = sub.add_parser("clean", help="clean one tenant's catalog table into Parquet")
    c.add_argument("--tenant", required=True)
    c.add_argument("--catalog-db", required=True)
    c.add_argument("--output-root", required=True)
    c.add_argument("--run-ts", required=True, help="ISO time, e.g. 2024-03-05T07:59:00")
    c.add_argument("--table", default=cleaning.CATALOG_TABLE)
    c.add_argument("--amount-mode", choices=("float", "decimal"), default="float")
    c.add_argument("--keep-first-row", action="store_true")
    land = sub.add_parser("landing", help="archive then stage current landing files")
    land.add_argument("--store", required=True)
    land.add_argument("--tenant", action="append", required=True)
    land.add_argument("--run-ts", required=True)
    land.add_argument("--run-dir", required=True)
    j = sub.add_parser("job", help="run a query-style job and write Parquet")
    j.add_argument("name", choices=sorted(job_names()))
    j.add_argument("--root", required=True, help="folder holding {table}.parquet")
    j.add_argument("--out", required=True)
    args = ap.parse_args(argv)

    spark = SparkSession.builder.appName(f"ledgerlane-{args.command}").getOrCreate()
    if args.command == "clean":
        report = cleaning.run_clean_job(
            spark, args.tenant, args.catalog_db, args.output_root,
            datetime.fromisoformat(args.run_ts), table=args.table,
            drop_first_row=not args.keep_first_row, amount_mode=args.amount_mode)
        print(json.dumps(report, default=str))
    elif args.command == "landing":
        from ledgerlane.plans.runs import raw_landing_run
        out = raw_landing_run(spark, args.store, args.tenant, datetime.fromisoformat(args.run_ts),
                              args.run_dir)
        print(json.dumps({"copies": out.count()}))
    else:
        job_names()[args.name](spark, args.root).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
