"""Command line: run one job over a folder of tables and write or show its result.

    python -m demandkit district_slot_gap --tables /data/rides --out /data/gaps
    python -m demandkit --list

Under ``spark-submit`` the session (master, resources, checkpoint folder)
comes from the submit options; ``--out`` writes Parquet (or CSV with
``--format csv``), replacing earlier output, and ``--show N`` prints rows.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from demandkit.plans import buyers, flights, forecast, messages, rides, scans, streams
from demandkit.session import work_path
from demandkit.sources.ride_text import import_tables

_MODULES = (rides, forecast, streams, flights, scans, buyers, messages)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Every public job function of the plans modules, by name."""
    found: dict[str, Callable[..., DataFrame]] = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:2] == ["spark", "folder"] and sig.return_annotation in ("DataFrame", DataFrame):
                found[name] = fn
    return found


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(prog="demandkit", description="Run one demandkit job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("--tables", help="folder holding one Parquet file per input table")
    parser.add_argument("--text", help="instead of --tables: folder of tab-separated ride tables, one folder each")
    parser.add_argument("--out", help="where to write the result (replaced if present)")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list:
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in registry or not (args.tables or args.text):
        parser.error("give a job name from --list and --tables or --text")
    spark = spark or SparkSession.builder.appName(f"demandkit-{args.job}").getOrCreate()
    tables = args.tables or import_tables(spark, args.text, work_path(spark, "text_tables"))
    result = registry[args.job](spark, tables)
    if args.out:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer.option("header", True).csv(args.out)
        else:
            writer.parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
