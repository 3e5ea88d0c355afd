"""Run one job from the command line.

    python -m mlweave <job> <source_dir> [--out PATH] [--show N] [--master M]

``source_dir`` holds the input tables as ``<name>.parquet``.  The result is
written as Parquet to ``--out`` when given, and its first rows are shown.
``python -m mlweave --list`` prints the job names.
"""

from __future__ import annotations

import argparse
import sys

from mlweave.jobs import all_jobs
from mlweave.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="mlweave")
    parser.add_argument("job", nargs="?")
    parser.add_argument("source_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    jobs = all_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs or not args.source_dir:
        parser.error(f"unknown job {args.job!r} or missing source_dir")
    spark = build_session(args.master)
    result = jobs[args.job](spark, args.source_dir)
    if args.out:
        result.write.parquet(args.out)
    if args.show:
        result.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
