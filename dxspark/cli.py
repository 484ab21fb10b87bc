"""Command line: list the jobs, or run one over a folder of tables.

    python -m dxspark list
    python -m dxspark run model_scorecard /data/tables --show 20
    python -m dxspark run prepare_dataset /data/tables --out /data/out/prepared
    python -m dxspark run train_model /data/tables --set epochs=50 --set hidden_dims=[64,32]
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys
from collections.abc import Callable

from dxspark.plans import documents, models, runs, score_log, specimens, streams, workflow

MODULES = [score_log, specimens, models, runs, workflow, documents, streams]


def jobs() -> dict[str, Callable]:
    """Every public plan function whose first parameters are (spark, data_dir)."""
    out = {}
    for mod in MODULES:
        for name, fn in vars(mod).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != mod.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                out[name] = fn
    return dict(sorted(out.items()))


def setting(text: str) -> tuple[str, object]:
    """``name=value`` as a name and a value, read as JSON where it is JSON."""
    name, given, value = text.partition("=")
    if not given:
        raise argparse.ArgumentTypeError(f"{text!r} is not name=value")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def main(argv: list[str] | None = None) -> int:
    ap = argparse.ArgumentParser(prog="dxspark", description="Run dxspark jobs over a folder of Parquet tables.")
    sub = ap.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--out", help="write the result as Parquet to this new path")
    run.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    run.add_argument("--set", type=setting, action="append", default=[], metavar="NAME=VALUE", help="a parameter of the job")
    run.add_argument("--master", default=None, help="Spark master; the session default when omitted")
    args = ap.parse_args(argv)
    table = jobs()
    if args.cmd == "list":
        for name, fn in table.items():
            doc = (inspect.getdoc(fn) or "").splitlines()[0] if inspect.getdoc(fn) else ""
            print(f"{name:32s} {doc}")
        return 0
    if args.job not in table:
        print(f"unknown job {args.job!r}; see 'python -m dxspark list'", file=sys.stderr)
        return 2
    from pyspark.sql import SparkSession

    from dxspark.session import build_session

    spark = build_session(args.master) if args.master else SparkSession.builder.getOrCreate()
    df = table[args.job](spark, args.data_dir, **dict(args.set))
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0
