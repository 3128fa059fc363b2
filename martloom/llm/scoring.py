"""Score texts with a context tree language model and a unigram baseline, both trained on the corpus."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, log10

from martloom.llm.context_tree import fit_context_tree
from martloom.llm.kernels import RaggedArray, word_hashes
from martloom.llm.weights import AdditiveModel, count_units, with_scores
from martloom.session import materialize, run_concurrently

END_TOKEN = 0
SMOOTHING = 0.5


def score_texts(documents: DataFrame, held_out: Column, depth: int = 4) -> DataFrame:
    """Train on the rows where ``held_out`` is false or null, including duplicates, and score every row.

    ``score`` is the text's log10 probability under the context tree, and ``bits_per_byte`` is its code
    length per byte, including the end token. ``base_score`` is the unigram log10 probability over
    ``n_tokens`` tokens (the words and one end token), of which ``n_known`` occur among the
    ``train_tokens``. An empty text consists of the end token only. ASCII letters are lowercased.
    """
    df = documents.select(
        "doc_id", "text", coalesce(held_out, lit(False)).alias("held_out")
    )
    train_df = df.filter(~col("held_out"))
    held_out_df = df.filter("held_out")
    (unigram_model, train_tokens), context_tree = run_concurrently(
        documents.sparkSession,
        lambda: fit_unigrams(train_df),
        lambda: fit_context_tree(train_df, held_out_df, depth),
    )
    unigram_result = col("words")
    tree_result = col("tree")
    return with_scores(df, {"words": unigram_model, "tree": context_tree}).select(
        "doc_id",
        "held_out",
        unigram_result.units.alias("n_tokens"),
        unigram_result.known.alias("n_known"),
        lit(train_tokens).cast("bigint").alias("train_tokens"),
        unigram_result.score.alias("base_score"),
        tree_result.score.alias("score"),
        (-tree_result.score * math.log2(10) / tree_result.units).alias("bits_per_byte"),
    )


def fit_unigrams(train_df: DataFrame) -> tuple[AdditiveModel, int]:
    """Fit a unigram model and return it with the training token count. Additive smoothing adds 0.5 to
    each word's count and to one out-of-vocabulary token. Words are identified by a 64-bit hash.
    """
    counts = materialize(count_units(train_df, _hash_tokens))
    num_tokens, vocab_size = counts.agg(
        coalesce(F.sum("frequency"), lit(0)), count("*")
    ).first()
    oov_log_prob = math.log10(SMOOTHING / (num_tokens + SMOOTHING * (vocab_size + 1)))
    weights = counts.withColumn("weight", log10(col("frequency") / SMOOTHING + 1))
    return AdditiveModel(weights, _hash_tokens, base=oov_log_prob), num_tokens


def _hash_tokens(texts: pa.Array) -> list[RaggedArray]:
    hashes, offsets = word_hashes(pc.ascii_lower(texts))
    return [
        RaggedArray(
            np.insert(hashes.view(np.int64), offsets[1:], END_TOKEN),
            offsets + np.arange(len(offsets)),
        )
    ]
