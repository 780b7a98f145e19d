"""Run one named job on a folder of raw extracts and print part of its result.

    python -m vitalstar state_ranking_vs_national /data/delivery-2026-01 --rows 20
    python -m vitalstar --list
"""

from __future__ import annotations

import argparse
import inspect
import sys


def job_names() -> list[str]:
    from vitalstar.plans import queries

    return sorted(
        name for name, fn in inspect.getmembers(queries, inspect.isfunction)
        if fn.__module__ == queries.__name__ and not name.startswith("_") and name != "saved_analysis_sql"
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="vitalstar", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("folder", nargs="?", help="folder holding <table>.parquet raw extracts")
    parser.add_argument("--rows", type=int, default=20, help="rows to show")
    parser.add_argument("--target", help="folder that a load, export or stream job writes to and resumes from")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default from spark-submit")
    parser.add_argument("--list", action="store_true", help="list the job names")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}")
    if not args.folder:
        parser.error("a folder of raw extracts is needed")

    from vitalstar.plans import queries
    from vitalstar.session import build_session

    spark = build_session(args.master, f"vitalstar-{args.job}")
    job = getattr(queries, args.job)
    if args.target and "target" not in inspect.signature(job).parameters:
        parser.error(f"{args.job} writes nothing to a target")
    extra = {"target": args.target} if args.target else {}
    job(spark, args.folder, **extra).show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
