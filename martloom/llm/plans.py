"""Preconfigured pipelines that run the corpus operators on a data directory with production settings.

The directory contains ``documents`` (``doc_id``, ``text``, ``lang``) and, where required, ``labels``
(``doc_id``, ``quality``) and ``benchmark`` (``item_id``, ``text``), each stored as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, octet_length, sha2

from martloom.llm.decontamination import flag_contaminated
from martloom.llm.discriminant import score_quality
from martloom.llm.documents import text_or_empty
from martloom.llm.licence_catalog import known_licences
from martloom.llm.licences import scan_licences
from martloom.llm.line_dedup import deduplicate_lines
from martloom.llm.near_duplicates import group_near_duplicates
from martloom.llm.packing import estimate_group_count, pack_chunks
from martloom.llm.perplexity import fit_reference_model, evaluate_quality
from martloom.llm.scoring import score_texts
from martloom.llm.sharding import HashRing, assign_shards
from martloom.llm.tokens import tokenize_and_chunk

SEQUENCE_LENGTH = 2048
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
NUM_SHARDS = 8
NUM_FOLDS = 5
MIN_QUALITY_SCORE = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def build_token_chunks(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into chunks of token ids. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return tokenize_and_chunk(
        documents, tokenizer_path, SEQUENCE_LENGTH, END_OF_DOCUMENT_ID, by_word=True
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document against the base quality rules and its language's perplexity range."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_reference_model(documents, read_table(spark, data_dir, "labels"))
    return _flatten_doc_id(evaluate_quality(documents, model))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each chunk's position in the packed training sequences and a checksum of its token ids."""
    documents = read_table(spark, data_dir, "documents")
    chunks = build_token_chunks(documents, tokenizer_dir).select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack_chunks(chunks, SEQUENCE_LENGTH, estimate_group_count(documents))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability and code length under models trained on four of five folds."""
    return score_texts(read_table(spark, data_dir, "documents"), held_out=_in_fold(1))


def licence_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the known licences and licence notices that each document matches or contains."""
    return scan_licences(
        read_table(spark, data_dir, "documents"), known_licences(spark)
    )


def shard_manifest(
    spark: SparkSession, data_dir: str, shards: int = NUM_SHARDS
) -> DataFrame:
    """Return each document's shard, slot, stored size and checksum.

    The balancing guarantee (``law``) is ``rows``: shard row counts differ by at most one. A row's shard
    also depends on the other rows, so ``grown_shard``, its shard after adding one to the ring, is null.
    """
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text_or_empty()).cast("bigint") + 1).alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        lit("rows").alias("law"),
    )
    return assign_shards(documents, HashRing(shards)).withColumn(
        "grown_shard", lit(None).cast("int")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and identify the matching item."""
    return flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, training on four of five folds."""
    held_out = _in_fold(0)
    train_labels = read_table(spark, data_dir, "labels").filter(~held_out)
    return score_quality(read_table(spark, data_dir, "documents"), train_labels).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines and return each document's line counts and a digest of the remaining text."""
    result = deduplicate_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), "result"
    )
    text_digest = sha2("result.text", 256).alias("kept_sha256")
    return result.select("doc_id", "result.n_lines", "result.n_dropped", text_digest)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact and near-duplicate documents and flag the one to keep in each group."""
    return _flatten_doc_id(
        group_near_duplicates(read_table(spark, data_dir, "documents"))
    )


def _in_fold(fold: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(fold)


def _flatten_doc_id(report: DataFrame) -> DataFrame:
    return report.select("document.doc_id", "*").drop("document")
