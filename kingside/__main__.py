"""Command line: run the whole analysis over a table folder and write every result.

    spark-submit -m kingside --tables s3://bucket/chess --out s3://bucket/results
    python -m kingside --csv data/games.csv --out results      # exploration of a CSV export
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from kingside.plans import pipeline


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="kingside", description="Chess games: prepare, explore and classify outcomes on Spark")
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--tables", help="folder holding games.parquet (and the other tables)")
    source.add_argument("--csv", help="CSV games export with a header")
    parser.add_argument("--explore-only", action="store_true", help="leave out the classifiers")
    parser.add_argument("--out", required=True, help="folder for the result tables (must not exist)")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("kingside").getOrCreate()
    if args.tables:
        manifest = pipeline.run(spark.read.parquet(f"{args.tables.rstrip('/')}/games.parquet"), args.out, not args.explore_only)
    else:
        manifest = pipeline.csv_pipeline(spark, args.csv, args.out, not args.explore_only)
    manifest.show(truncate=False)


if __name__ == "__main__":
    main()
