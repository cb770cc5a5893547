"""Command line: run one report, or the load chain, from spark-submit or python -m.

    python -m orderlens report state_monthly_revenue RAW_DIR [--output PATH] [--show 20]
    python -m orderlens refresh RAW_DIR ROOT
    python -m orderlens list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from orderlens.plans import refresh, reports


def _reports() -> dict:
    return {name: fn for name, fn in inspect.getmembers(reports, inspect.isfunction)
            if fn.__module__ == reports.__name__ and not name.startswith("_")}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="orderlens", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the report names")
    rep = sub.add_parser("report", help="run one report")
    rep.add_argument("name")
    rep.add_argument("raw_dir")
    rep.add_argument("--output", help="write the result as parquet to this new folder")
    rep.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    ref = sub.add_parser("refresh", help="stage, build, validate and publish the warehouse")
    ref.add_argument("raw_dir")
    ref.add_argument("root")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(_reports())))
        return 0

    from orderlens.session import build_session
    spark = build_session(args.master)
    if args.command == "report":
        df = _reports()[args.name](spark, args.raw_dir)
        if args.output:
            df.write.mode("errorifexists").parquet(args.output)
        else:
            df.show(args.show, truncate=False)
        return 0
    staged = refresh.staging_ingest(spark, args.raw_dir, args.root)
    staged.show(truncate=False)
    report = refresh.warehouse_refresh(spark, args.root)
    report.show(truncate=False)
    if any(r["status"] != "published" for r in report.collect()):
        return 1
    refresh.view_publish(spark).show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
