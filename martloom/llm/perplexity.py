"""Quality rules: reject texts that are too short, too repetitive, or unlike trusted text.

A Kneser-Ney model fitted on the trusted documents gives every text a per-byte perplexity. Each language
has an accepted range around its own median. Symbol noise, all-caps and garbled text fall above it;
filler that is more predictable than prose falls below it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    get,
    log,
    min_by,
    percentile,
    struct,
    xxhash64,
)

from martloom.llm.documents import (
    distinct_texts,
    document_key,
    join_on_expression,
    text_or_empty,
    exclude_documents,
)
from martloom.llm.kneser_ney import fit_kneser_ney
from martloom.llm.text_statistics import text_statistics
from martloom.llm.weights import AdditiveModel, with_scores
from martloom.llm.wordings import find_first_occurrences, text_fingerprints
from martloom.operators.joins import lookup_join
from martloom.session import materialize

REPORTED_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the base rules, and perplexity bounds as multiples of each language's median."""

    min_words: int = 20
    max_repeated_percent: int = 30
    lower_band: float = 0.6
    upper_band: float = 2.5


def fit_reference_model(
    documents: DataFrame, labels: DataFrame, order: int = 5
) -> AdditiveModel:
    """Fit a model on the texts whose ``doc_id`` has a ``quality`` of 1 in ``labels``.

    Exact and near duplicates count once. Otherwise the model would memorise a heavily duplicated text,
    which would then fall below the lower perplexity bound. Texts without words are ignored.
    """
    trusted_ids = materialize(
        labels.filter(col("quality") == 1).select("doc_id").distinct()
    )
    texts = documents.select("doc_id", "text")
    first_occurrences = materialize(
        find_first_occurrences(
            join_on_expression(texts, col("doc_id"), trusted_ids, "semi")
        )
    )
    return fit_kneser_ney(
        distinct_texts(
            join_on_expression(texts, document_key(), first_occurrences, "semi")
        ),
        order,
    )


def evaluate_quality(
    documents: DataFrame, model: AdditiveModel, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's ``document``, ``lang``, ``REPORTED_COUNTS``, ``base_failed``, ``kept`` and
    ``perplexity``, with the inclusive bounds ``min_perplexity`` and ``max_perplexity``.

    A language's median is computed over its texts that pass the base rules; if none do, its bounds are null.
    Texts with the same fingerprint count once, so that large numbers of near duplicates do not skew the
    bounds. A null ``lang`` is treated as a separate language. Empty texts fail the base rules. If the model was
    fitted on no text, all perplexities are 256, so only the base rules take effect.
    """
    features = documents.select(
        document_key().alias("document"),
        "lang",
        "text",
        text_statistics(text_or_empty()).alias("counts"),
        get(text_fingerprints(text_or_empty(), 1), 0).alias("mark"),
    )
    counts, fit = col("counts"), col("fit")
    is_repetitive = (
        100 * counts.n_repeat_words > rules.max_repeated_percent * counts.n_words
    )
    scored = with_scores(features, {"fit": model}).select(
        "document",
        "mark",
        struct("lang").alias("language"),
        *[counts[name].alias(name) for name in REPORTED_COUNTS],
        ((counts.n_words < rules.min_words) | is_repetitive).alias("base_failed"),
        F.pow(10.0, -fit.score / fit.units).alias("perplexity"),
    )
    in_bounds = col("perplexity").between(col("min_perplexity"), col("max_perplexity"))
    return lookup_join(
        scored, materialize(_compute_perplexity_bounds(scored, rules)), ["language"]
    ).select(
        "document",
        "language.lang",
        *REPORTED_COUNTS,
        "base_failed",
        (~col("base_failed") & in_bounds).alias("kept"),
        "perplexity",
        "min_perplexity",
        "max_perplexity",
    )


def drop_low_quality(
    documents: DataFrame, model: AdditiveModel, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of ``documents`` that pass ``evaluate_quality``."""
    return exclude_documents(
        documents, evaluate_quality(documents, model, rules).filter(~col("kept"))
    )


def _compute_perplexity_bounds(scored: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute per-language bounds. Medians use a histogram with 0.1% bins, whose size does not grow with the corpus."""
    log_bin = F.round(log(min_by("perplexity", xxhash64("document.digest"))), 3).alias(
        "step"
    )
    binned = scored.filter(~col("base_failed")).groupBy("language", "mark").agg(log_bin)
    median = exp(percentile("step", 0.5, col("count")))
    histogram = binned.groupBy("language", "step").count()
    return histogram.groupBy("language").agg(
        (median * rules.lower_band).alias("min_perplexity"),
        (median * rules.upper_band).alias("max_perplexity"),
    )
