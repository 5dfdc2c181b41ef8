"""Run one named job of the lake from the command line.

    python -m pinglake --list
    python -m pinglake speeding_report /data/tables --show 20
    python -m pinglake speed_windows_closed /data/tables --out /lake/gold/rebuilt

Jobs are the ``(spark, tables_dir)`` functions of ``pinglake.plans``.  With
``--out`` the result is written as Parquet (the folder must not exist yet);
otherwise its first rows are printed untruncated.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pinglake.plans import batch, dashboard, streams

_MODULES = (batch, streams, dashboard)


def jobs() -> dict:
    """Every public ``(spark, tables_dir)`` job defined in the plan modules."""
    found = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = inspect.signature(fn).parameters
            required = [n for n, p in params.items() if p.default is inspect.Parameter.empty]
            if required == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m pinglake", description="Run one job of the telemetry lake.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing (default 20)")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--master", help="Spark master, for example local[8]; default: from spark-submit")
    parser.add_argument("--shuffle-partitions", type=int, help="spark.sql.shuffle.partitions")
    args = parser.parse_args(argv)

    available = jobs()
    if args.list:
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return 0
    if not args.job or not args.tables_dir:
        parser.error("give a job and a tables folder, or --list")
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see --list")

    from pinglake.session import build_session

    spark = build_session(app_name=f"pinglake-{args.job}", master=args.master, shuffle_partitions=args.shuffle_partitions)
    result = available[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
