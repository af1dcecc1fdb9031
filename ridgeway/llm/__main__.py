"""Run one corpus query: `python -m ridgeway.llm <query> --tables <folder> --output <folder>`."""

import argparse

from pyspark.sql import DataFrame, SparkSession

from ridgeway.llm import queries
from ridgeway.runtime.scratch import cleanup_scratch
from ridgeway.runtime.session import build_session
from ridgeway.sources.outputs import JobOutput

QUERIES = {
    query.__name__: query
    for query in (
        queries.archived_pages,
        queries.document_languages,
        queries.quality_scores,
        queries.repetition_verdicts,
        queries.license_labels,
        queries.toxicity_scores,
        queries.exact_duplicates,
        queries.near_duplicates,
        queries.source_mix,
        queries.packed_sequences,
    )
}


def save_query_result(
    spark: SparkSession, name: str, tables_dir: str, output_dir: str
) -> DataFrame:
    """Write a query's result to table `name` in `output_dir`, unless a previous run already wrote it."""
    return JobOutput(spark, output_dir, name, [tables_dir]).table(
        name, lambda: QUERIES[name](spark, tables_dir)
    )


def main() -> None:
    parser = argparse.ArgumentParser(
        prog="ridgeway.llm", description="Apply one operator to a whole corpus."
    )
    subparsers = parser.add_subparsers(dest="query", required=True, metavar="query")
    for name, query in QUERIES.items():
        subparser = subparsers.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "--tables",
            required=True,
            help="folder that holds each input table as <table>.parquet",
        )
        subparser.add_argument("--output", required=True, help="folder to write to")
    args = parser.parse_args()
    spark = build_session()
    try:
        save_query_result(spark, args.query, args.tables, args.output)
    finally:
        cleanup_scratch(spark)
        spark.stop()


if __name__ == "__main__":
    main()
