"""Command line: run one report over a landing root.

    spark-submit ledgerscope/cli.py JOB LANDING_ROOT [--out PATH] [--out-root PATH] [--run-id ID] [--k K] ...

Without ``--out`` the result is printed (at most ``--show`` rows); with it the
result is written as JSON Lines. With ``--out-root``, jobs that publish run
folders or tables write there (see ``ledgerscope.publishing``). The other
options are parameters of single jobs; one that the job lacks is an error.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from pathlib import Path

if __package__ in (None, ""):
    sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

from pyspark.sql import SparkSession

from ledgerscope import jobs, publishing
from ledgerscope.sinks.json import write_json


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> int:
    known = available_jobs()
    parser = argparse.ArgumentParser(description="Run a ledger report over a landing root.")
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("root", help="folder holding tx_lines, block_lines, contract_lines and scam_lines")
    parser.add_argument("--out", help="write the result here as JSON Lines")
    options = [
        parser.add_argument("--out-root", help="publish the result in a run folder or table below this location"),
        parser.add_argument("--run-id", help="name of the run folder; reuse it to resume a stopped run"),
        parser.add_argument("--k", type=int, help="length of a top list, or number of clusters"),
        parser.add_argument("--category", help="scam category, exactly as written"),
        parser.add_argument("--max-hops", type=int, help="transfers to follow from a scam address"),
        parser.add_argument("--table-path", help="table that an upsert continues"),
        parser.add_argument("--folder", help="folder of the earlier run that a stream continues"),
    ]
    parser.add_argument("--show", type=int, default=50, help="rows to print when --out is not given")
    args = parser.parse_args(argv)

    fn = getattr(publishing, args.job, known[args.job]) if args.out_root else known[args.job]
    kwargs = {o.dest: getattr(args, o.dest) for o in options if getattr(args, o.dest) is not None}
    for name in kwargs.keys() - inspect.signature(fn).parameters.keys():
        parser.error(f"{args.job} does not take --{name.replace('_', '-')}")
    spark = SparkSession.builder.appName(f"ledgerscope-{args.job}").getOrCreate()
    result = fn(spark, args.root, **kwargs)
    if args.out:
        write_json(result, args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
