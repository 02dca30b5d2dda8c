"""Run one query from the command line and write its result.

    python -m pagewright frequency.top_words s3://bucket/tables s3://bucket/out/top_words
    python -m pagewright search.hybrid_search /data/tables --show 20

On a cluster, submit this file (``spark-submit --py-files <package zip>
pagewright/__main__.py ...``) with the same arguments.

The query is named ``<plans module>.<function>``, for example
``documents.document_layers_job``; it reads ``<tables_dir>/<table>.parquet``.
The result is written as Parquet (overwriting) or, with ``--show``, printed.
"""

from __future__ import annotations

import argparse
import importlib


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m pagewright", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("query", help="plans module and function, e.g. frequency.top_words")
    parser.add_argument("tables_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("output", nargs="?", help="where to write the result as Parquet")
    parser.add_argument("--show", type=int, metavar="N", help="print N rows instead of writing")
    args = parser.parse_args(argv)
    if args.output is None and args.show is None:
        parser.error("give an output location or --show N")

    module_name, _, func_name = args.query.rpartition(".")
    if not module_name:
        parser.error("the query is <plans module>.<function>")
    query = getattr(importlib.import_module(f"pagewright.plans.{module_name}"), func_name)

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"pagewright {args.query}").getOrCreate()
    result = query(spark, args.tables_dir)
    if args.show is not None:
        result.show(args.show, truncate=80)
    else:
        result.write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
