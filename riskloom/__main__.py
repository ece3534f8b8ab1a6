"""Run one job from the command line and write its result as Parquet.

    python -m riskloom features_1m /data/fraud --output /data/out/features_1m
    python -m riskloom --list

The session comes from ``spark-submit`` settings (or a local one when run
directly); set ``spark.checkpoint.dir`` to a shared folder on a cluster.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame

from .plans import dataset, features, ingest, monitoring, retraining, scoring, streams, training

MODULES = (ingest, features, dataset, training, retraining, scoring, monitoring, streams)


def jobs() -> dict:
    """Every public function of the plan modules that takes (spark, data_dir)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:2] == ["spark", "data_dir"] and \
                    sig.return_annotation in ("DataFrame", DataFrame):
                found[name] = fn
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m riskloom", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--output", help="write the result here as Parquet (default: show 20 rows)")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:28s} {doc[0] if doc else ''}")
        return
    from .session import build_session
    spark = build_session()
    result = available[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
