"""Run one job from the command line and write its rows.

    python -m medledger warehouse.warehouse_build /data/erp --output /data/out/fact --format parquet
    python -m medledger inventory.reorder_report /data/erp --as-of 2019-10-20 --output /data/out/reorder
    python -m medledger inventory.lot_recall_exposure /data/erp --lots 190121-1 --output /data/out/recall

The job is ``<plans module>.<function>``; ``data_dir`` holds the input tables.
Without ``--output`` the row count is printed.  The session comes from
``spark-submit`` or the environment (master, checkpoint folder, JDBC settings).
"""

from __future__ import annotations

import argparse
import importlib
import inspect

from pyspark.sql import SparkSession

MODULES = ("warehouse", "inventory", "customers", "changes", "wholesale", "ingest")


def resolve(name: str):
    module, _, func = name.partition(".")
    if module not in MODULES or not func:
        raise SystemExit(f"job must be one of <{'|'.join(MODULES)}>.<function>, got {name!r}")
    job = getattr(importlib.import_module(f"medledger.plans.{module}"), func, None)
    if job is None or not callable(job) or func.startswith("_"):
        raise SystemExit(f"no job {name!r}")
    return job


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m medledger")
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--output")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--as-of", dest="as_of")
    parser.add_argument("--month")
    parser.add_argument("--lots", help="one lot number, for jobs that report on a single lot")
    args = parser.parse_args(argv)
    job = resolve(args.job)
    params = inspect.signature(job).parameters
    given = (("as_of", args.as_of), ("month", args.month), ("lots", args.lots))
    kwargs = {k: v for k, v in given if v and k in params}
    spark = SparkSession.builder.appName(f"medledger {args.job}").getOrCreate()
    df = job(spark, args.data_dir, **kwargs)
    if args.output:
        df.write.mode("overwrite").format(args.format).save(args.output)
    else:
        print(df.count())


if __name__ == "__main__":
    main()
