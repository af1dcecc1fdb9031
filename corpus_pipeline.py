"""Build packed training sequences from raw documents.

    python corpus_pipeline.py <folder of tables> <output folder>

Each stage is written to Parquet and read back by the next, so losing an executor recomputes only part of one stage.
All stages except the last preserve the document schema. Nulls, empty texts, duplicate rows and empty tables are
handled as documented by each stage's operator.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ridgeway.llm import exact_dedup, language, mixing, packing, simhash
from ridgeway.llm.queries import MIXTURE, load_default_tokenizer, in_fold
from ridgeway.llm.tables import DOCUMENTS
from ridgeway.runtime.scratch import cleanup_scratch, scratch_path
from ridgeway.runtime.session import build_session
from ridgeway.sources.outputs import JobOutput


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or have no language with a probability of at least 0.5."""
    return language.filter_by_language(
        docs, language.fit_language_model(docs.where(~in_fold(2, of=4)))
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the one with the largest id."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove SimHash near-duplicates, keeping the document with the smallest id in each cluster."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target proportion. Repeated documents keep their id."""
    return mixing.mix_documents(docs, MIXTURE)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all documents, including upsampled copies, into training sequences."""
    return packing.pack_documents(docs, load_default_tokenizer(spark))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the result of the last stage.

    Each stage writes a table to `output_dir`, or to scratch space. A rerun with the same `output_dir` skips
    completed stages.
    """
    out = JobOutput(
        spark,
        output_dir or scratch_path(spark, "corpus"),
        "corpus",
        [DOCUMENTS.path(sf_dir)],
    )
    docs = DOCUMENTS.read(spark, sf_dir)
    for name, stage in STAGES:
        docs = out.table(name, partial(stage, spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="folder that holds documents.parquet")
    parser.add_argument(
        "output", help="folder to write to; run again with the same one to resume"
    )
    options = parser.parse_args()
    spark = build_session()
    try:
        run(spark, options.tables, options.output)
    finally:
        cleanup_scratch(spark)
        spark.stop()


if __name__ == "__main__":
    main()
