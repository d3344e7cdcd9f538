"""Run one job from the command line.

    python -m revscope <job> <tables_dir> [--set NAME=VALUE ...] [--show N] [--out PATH] [--master URL]

``--set`` gives a job's own parameters, such as ``category=Audio``; lists and
numbers are written as in JSON.

Without ``--out`` the first N rows are printed; with it the whole result is
written as Parquet to PATH (replacing what was there). ``python -m revscope
--list`` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys

from revscope.plans import jobs


def job_names() -> list[str]:
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ != jobs.__name__ or name.startswith("_"):
            continue
        sig = inspect.signature(fn)
        if list(sig.parameters)[:2] == ["spark", "tables_dir"] and sig.return_annotation in ("DataFrame",):
            names.append(name)
    return sorted(names)


def parameter(text: str) -> tuple[str, object]:
    """``name=value`` as a pair; a value that is not JSON is taken as text."""
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m revscope", description="Run one review-analytics job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder of <table>.parquet inputs")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a parameter of the job; may be repeated")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--out", help="write the whole result as Parquet to this path")
    parser.add_argument("--master", help="Spark master URL (default: the environment's)")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if not args.job or not args.tables_dir:
        parser.error("give a job name and a tables folder")
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}; see --list")
    chosen = dict(parameter(text) for text in args.set)
    unknown = chosen.keys() - list(inspect.signature(getattr(jobs, args.job)).parameters)[2:]
    if unknown:
        parser.error(f"{args.job} has no parameter {sorted(unknown)[0]!r}")
    from revscope.session import build_session

    spark = build_session(args.master)
    result = getattr(jobs, args.job)(spark, args.tables_dir, **chosen)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
