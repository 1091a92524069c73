"""Run one named query over a data folder: ``python -m marketbars NAME FOLDER [--out PATH]``.

With ``--out`` the result is written as Parquet (replacing the folder);
otherwise the first rows are printed. Under ``spark-submit`` the session takes
the cluster's settings, including the shared ``spark.checkpoint.dir`` that
writing jobs use.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from marketbars import queries


def available() -> list[str]:
    """Names of the queries: public functions of :mod:`marketbars.queries` taking (spark, folder)."""
    names = []
    for name, fn in inspect.getmembers(queries, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != queries.__name__:
            continue
        if list(inspect.signature(fn).parameters) == ["spark", "folder"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="marketbars", description=__doc__.splitlines()[0])
    parser.add_argument("name", nargs="?", help="query to run")
    parser.add_argument("folder", nargs="?", help="folder holding the landed tables")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--list", action="store_true", help="list the query names")
    args = parser.parse_args(argv)
    names = available()
    if args.list or not args.name:
        print("\n".join(names))
        return 0
    if args.name not in names or not args.folder:
        parser.error(f"unknown query or missing folder; choose from: {', '.join(names)}")
    spark = SparkSession.builder.appName(f"marketbars-{args.name}").getOrCreate()
    result = getattr(queries, args.name)(spark, args.folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
