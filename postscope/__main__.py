"""Command line: run the whole study, or one query, over a folder of tables.

    python -m postscope list
    python -m postscope query top_hashtags --tables /data/tables [--rows 20]
    python -m postscope query daily_counts --tables /data/tables --out /data/results/daily
    python -m postscope report --tables /data/tables --out /data/results/study
    python -m postscope report --exports /landing/exports --tables /data/words --out /data/results/study
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession


def _queries() -> dict:
    from postscope.plans import jobs

    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params == ["spark", "tables_dir"]:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="postscope")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the queries")
    q = sub.add_parser("query", help="run one query")
    q.add_argument("name")
    q.add_argument("--tables", required=True, help="folder holding posts.parquet and the word tables")
    q.add_argument("--rows", type=int, default=20, help="rows to show when no --out is given")
    q.add_argument("--out", help="write the result to this new folder as Parquet instead of showing it")
    r = sub.add_parser("report", help="run the whole study and save its results")
    r.add_argument("--tables", required=True)
    r.add_argument("--exports", help="read posts from the CSV exports in this folder; --tables then needs the word tables only")
    r.add_argument("--out", required=True, help="new folder for the results")
    args = parser.parse_args(argv)

    queries = _queries()
    if args.command == "list":
        print("\n".join(sorted(queries)))
        return 0
    spark = SparkSession.builder.appName("postscope").getOrCreate()
    if args.command == "query":
        if args.name not in queries:
            parser.error(f"unknown query {args.name!r}; see 'python -m postscope list'")
        df = queries[args.name](spark, args.tables)
        if args.out:
            df.write.parquet(args.out)
        else:
            df.show(args.rows, truncate=80)
        return 0
    from postscope.plans.study import load_exports, study_report

    study_report(spark, load_exports(spark, args.exports, args.tables) if args.exports else args.tables, args.out).show(30, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
