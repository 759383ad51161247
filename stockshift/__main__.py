"""Run one job over a data folder: ``python -m stockshift <job> <data_dir> [--store DIR] [--output DIR] [--show N]``.

Jobs are the ``(spark, data_dir)`` functions of :mod:`stockshift.plans`.  With
``--output`` the result is written as Parquet; otherwise the first rows are
printed.  ``--store`` names a lasting table folder: loads update its tables, and
reports read them instead of the extracts.  ``spark.checkpoint.dir`` must name a folder every executor can reach.
"""

from __future__ import annotations

import argparse
import sys

from stockshift.plans import catalogue, masterdata, migration, reports, sales, sources, stock, streams
from stockshift.plans.views import RunViews
from stockshift.sources.tables import TableStore

MODULES = (catalogue, stock, masterdata, reports, sales, migration, sources, streams)


def find_job(name: str):
    for m in MODULES:
        fn = getattr(m, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name!r}")


def find_store_job(name: str):
    """The form of a load or report that takes (views, store)."""
    for m in MODULES:
        fn = getattr(m, f"{name}_into", None) or getattr(m, f"{name}_from", None)
        if fn:
            return fn
    raise SystemExit(f"job {name!r} does not work on a store")


def main(argv=None) -> int:
    ap = argparse.ArgumentParser(prog="python -m stockshift", description=__doc__)
    ap.add_argument("job")
    ap.add_argument("data_dir")
    ap.add_argument("--store", help="folder of the tables that a load updates or a report reads")
    ap.add_argument("--output", help="write the result here as Parquet")
    ap.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    args = ap.parse_args(argv)

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"stockshift-{args.job}").getOrCreate()
    if args.store:
        df = find_store_job(args.job)(RunViews(spark, args.data_dir), TableStore(spark, args.store))
    else:
        df = find_job(args.job)(spark, args.data_dir)
    if args.output:
        df.write.mode("errorifexists").parquet(args.output)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
