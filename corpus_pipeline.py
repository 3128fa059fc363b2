"""Clean raw documents and pack them into training sequences: ``python corpus_pipeline.py DATA_DIR OUTPUT_DIR``.

Each stage reads the full output of the previous stage and is materialized to Parquet before the next starts.
Every stage except the last preserves its input columns. Nulls, duplicates, empty texts and empty tables
are handled as described in ``martloom.llm``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from martloom.llm.decontamination import drop_contaminated
from martloom.llm.line_dedup import drop_repeated_lines
from martloom.llm.near_duplicates import drop_near_duplicates
from martloom.llm.packing import estimate_group_count, pack_chunks
from martloom.llm.perplexity import drop_low_quality, fit_reference_model
from martloom.llm.plans import SEQUENCE_LENGTH, read_table, build_token_chunks
from martloom.session import build_session, materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, short, repetitive, or unlike the documents labelled good."""
    return drop_low_quality(
        docs, fit_reference_model(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate long lines that occur in three or more documents. Rows are kept even if they become empty."""
    return drop_repeated_lines(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per cluster of exact and near duplicates. Null and empty texts form one cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids``, their checksum and its position in a sequence."""
    packed_df = pack_chunks(
        build_token_chunks(docs), SEQUENCE_LENGTH, estimate_group_count(docs)
    )
    return packed_df.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_shared_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "data_dir", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output_dir", help="new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
