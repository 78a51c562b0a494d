"""Run one job from the command line and store its result as Parquet.

    python -m ledgerline <job> <data_dir> <output_dir> [--master local[8]] [--warehouse <folder>]
    python -m ledgerline --list
"""

from __future__ import annotations

import argparse
import inspect

from ledgerline import jobs
from ledgerline.session import build_session


def available() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if fn.__module__ == jobs.__name__ and not name.startswith("_")
            and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ledgerline", description="Run a ledgerline job and write its result.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output_dir", nargs="?")
    parser.add_argument("--master", default=None)
    parser.add_argument("--warehouse", default=None, help="folder in which the courier flow keeps its tables between calls")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = available()
    if args.list or not args.job:
        for name, fn in sorted(registry.items()):
            summary = (inspect.getdoc(fn) or '').split(chr(10))[0]
            print(f"{name:34s} {summary}")
        return
    if args.job not in registry or not args.data_dir or not args.output_dir:
        parser.error("give a known job, the input folder and a new output folder")
    job = registry[args.job]
    if args.warehouse and "warehouse" not in inspect.signature(job).parameters:
        parser.error(f"{args.job} keeps no warehouse")
    spark = build_session(args.master, app_name=f"ledgerline-{args.job}")
    job(spark, args.data_dir, **({"warehouse": args.warehouse} if args.warehouse else {})).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
