"""Command line: ``python -m retailfold JOB --input DIR --output DIR``.

Runs one named job over the raw tables in ``--input`` (``<table>.parquet``
files). Tables that the job publishes go to ``--output``; the job's result is
also written there as a Parquet table named after the job, unless it is a
table the job already published. ``--set year=2019`` changes a job's parameter.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import os
import sys

from retailfold.jobs import DESCRIPTIONS, JOBS, WRITE_THEIR_RESULT
from retailfold.session import build_session
from retailfold.sources import tables


def job_parameters(job: str, settings: list[str]) -> dict[str, int | dt.date | str]:
    """The values of ``NAME=VALUE`` settings, each of the type of the parameter's default in the job."""
    defaults = {name: p.default for name, p in inspect.signature(JOBS[job]).parameters.items() if isinstance(p.default, int | dt.date | str)}
    out = {}
    for setting in settings:
        name, _, value = setting.partition("=")
        if name not in defaults:
            raise ValueError(f"{job} has no parameter {name!r}; it has: {', '.join(defaults) or 'none'}")
        out[name] = dt.date.fromisoformat(value) if isinstance(defaults[name], dt.date) else type(defaults[name])(value)
    return out


def main(argv: list[str] | None = None) -> int:
    if argv is None:
        argv = sys.argv[1:]
    if argv[:1] == ["--list"]:
        for name in sorted(JOBS):
            print(f"{name:34} {DESCRIPTIONS.get(name, '')}")
        return 0
    parser = argparse.ArgumentParser(prog="retailfold", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS), help="job name; --list shows them all")
    parser.add_argument("--input", required=True, help="folder of raw <table>.parquet files")
    parser.add_argument("--output", required=True, help="folder for the written tables")
    parser.add_argument("--checkpoint-dir", help="shared folder for checkpoints (default: the session's)")
    parser.add_argument("--master", help="Spark master URL, for runs outside spark-submit")
    parser.add_argument(
        "--shuffle-partitions", help="initial shuffle partitions (adaptive execution merges them); default 4000"
    )
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="job parameter, such as year=2019 or as_of=2020-01-31")
    args = parser.parse_args(argv)
    try:
        parameters = job_parameters(args.job, args.set)
    except ValueError as error:
        parser.error(str(error))

    conf = {"spark.retailfold.output.dir": args.output}
    if args.checkpoint_dir:
        conf["spark.checkpoint.dir"] = args.checkpoint_dir
    if args.shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = args.shuffle_partitions
    spark = build_session(f"retailfold-{args.job}", args.master, conf)
    spark.conf.set("spark.retailfold.output.dir", args.output)
    result = JOBS[args.job](spark, args.input, **parameters)
    target = os.path.normpath(os.path.join(args.output, args.job))
    if args.job not in WRITE_THEIR_RESULT and not any(target in f for f in result.inputFiles()):
        tables.publish(result, args.job, args.output)
    print(f"{args.job}: written under {args.output}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
