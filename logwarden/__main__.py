"""Run one job over a folder of tables and write its result.

    python -m logwarden brute_force --data /data/tables --out /data/out/brute_force
    python -m logwarden --list

The job is any function ``(spark, data_dir)`` of :mod:`logwarden.plans`.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from logwarden.plans import dashboards, detections, hosttext, investigations, records, registry, streams

_MODULES = (detections, records, hosttext, registry, dashboards, investigations, streams)


def jobs() -> dict:
    """Job name -> function, for every ``(spark, data_dir)`` function of the plans."""
    out = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params == ["spark", "data_dir"]:
                out[name] = fn
    return out


def run(spark, job: str, data_dir: str, out: str | None, fmt: str = "parquet") -> int:
    """Run ``job``; write to ``out`` (never replacing it) or show a sample."""
    table = jobs()
    if job not in table:
        raise SystemExit(f"unknown job {job!r}; --list shows the jobs")
    df = table[job](spark, data_dir)
    if out:
        df.write.mode("errorifexists").format(fmt).save(out)
    else:
        df.show(20, truncate=120)
    return 0


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m logwarden", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?", help="job name, e.g. brute_force")
    parser.add_argument("--data", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="folder to write the result to (must not exist)")
    parser.add_argument("--format", default="parquet", help="output format (parquet, json, ...)")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name, fn in sorted(jobs().items()):
            doc = (fn.__doc__ or "").strip().split("\n")[0]
            print(f"{name:40s} {doc}")
        return 0
    if not args.data:
        parser.error("--data is required")
    from logwarden.session import builder
    spark = builder(args.master).getOrCreate()
    try:
        return run(spark, args.job, args.data, args.out, args.format)
    finally:
        spark.stop()


if __name__ == "__main__":
    sys.exit(main())
