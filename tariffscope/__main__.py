"""Run one job from the command line.

    python -m tariffscope <job> <tables_dir> [--files FOLDER] [--out PATH] [--format parquet|csv] [--show N]

``<job>`` is a function of ``tariffscope.jobs`` (``python -m tariffscope
--list`` prints them).  With ``--out`` the result is written there, else
the first rows are shown.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from . import jobs
from .session import local_session
from .sources.store import write_report_csv


def job_names() -> list[str]:
    skip = {"prepare", "landing", "monthly_fact", "annual_fact", "monthly_build"}
    return sorted(n for n, f in vars(jobs).items()
                  if inspect.isfunction(f) and f.__module__ == jobs.__name__
                  and not n.startswith("_") and n not in skip)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tariffscope")
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--files", help="folder of raw files, for jobs that read one")
    parser.add_argument("--out")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--cores", type=int, default=8)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name in job_names():
            doc = (getattr(jobs, name).__doc__ or "").strip().splitlines()
            print(f"{name:32} {doc[0] if doc else ''}")
        return 0
    if args.job not in job_names() or not args.tables_dir:
        parser.error("give a job from --list and a tables folder")
    spark = local_session(args.cores)
    options = {"files": args.files} if args.files else {}
    df = getattr(jobs, args.job)(spark, args.tables_dir, **options)
    if args.out and args.format == "csv":
        write_report_csv(df, args.out)
    elif args.out:
        df.write.parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
