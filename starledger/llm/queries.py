"""Queries that run the corpus operators with production settings on a data directory.

The tables are ``documents`` (``doc_id``, ``text``, ``lang``, ``source``), ``labels`` (``doc_id``,
``quality``, ``toxic``) and ``benchmark`` (``item_id``, ``text``). The classifiers exclude a
deterministic subset of ids from training and flag it as ``held_out``, so that their accuracy can
be evaluated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
    when,
)

from starledger.llm.compression import CompressionClassifier
from starledger.llm.decontamination import find_leaks
from starledger.llm.frames import join_by_key, with_result_columns
from starledger.llm.identifiers import IDENTIFIER_KINDS
from starledger.llm.language_id import UNDETERMINED, LanguageIdentifier
from starledger.llm.mixing import MixtureLevel, MixtureConfig, mix_sources
from starledger.llm.near_duplicates import near_duplicate_groups
from starledger.llm.perplexity import perplexity_filter
from starledger.llm.relevance import cross_entropy_difference
from starledger.llm.sanitisation import Sanitiser
from starledger.llm.secret_scan import GENERIC_RULES, scan_secrets
from starledger.llm.toxicity import ToxicityModel
from starledger.scratch import materialize
from starledger.sources.tables import read_table

DECISION_THRESHOLD = 0.5

# Training data mixture: the sources in each curated domain, and the weights at each level.
CURATED_DOMAINS = {
    "wiki": ("src1", "src2", "src3", "src4"),
    "books": ("src5", "src6", "src7"),
    "news": ("src8", "src9", "src10", "src11"),
}
GENERAL_DOMAIN = "web"
TRAINING_RECIPE = MixtureConfig(
    levels=(
        MixtureLevel("domain", {"web": 0.4, "wiki": 0.25, "books": 0.2, "news": 0.15}),
        MixtureLevel(
            "lang", {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}, default=0.05
        ),
        MixtureLevel("source"),
    ),
    corpus_share=0.8,
    max_epochs=2,
)


def _is_held_out(num_folds: int, fold: int) -> Column:
    """Return whether a row is excluded from training: its id hashes to ``fold`` or is null."""
    checksum = crc32(col("doc_id").cast("string"))
    return coalesce(checksum % num_folds == fold, lit(True)).alias("held_out")


def _read_documents(spark: SparkSession, sf_dir: str, *extra_cols: str) -> DataFrame:
    return read_table(spark, sf_dir, "documents").select("doc_id", "text", *extra_cols)


def _read_training_labels(
    spark: SparkSession, sf_dir: str, label_col: str, held_out: Column
) -> DataFrame:
    labels = read_table(spark, sf_dir, "labels").filter(~held_out)
    return labels.select("doc_id", col(label_col).alias("label"))


def _prediction_columns(score_col: str) -> list[Column]:
    predicted = (col(score_col) >= DECISION_THRESHOLD).cast("int")
    return [col(score_col).alias("score"), predicted.alias("predicted")]


def _span_summary_columns(spans_col: str, base_kinds: Sequence[str]) -> list[Column]:
    """Return a count for each of ``base_kinds``, a digest of those spans, and all spans serialized."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter(spans_col, lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    return [
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(serialize_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        serialize_spans(col(spans_col)).alias("spans"),
    ]


def train_toxicity_model(spark: SparkSession, sf_dir: str) -> ToxicityModel:
    """Fit the toxicity model on the training split of the labels in ``sf_dir``."""
    labels = _read_training_labels(spark, sf_dir, "toxic", _is_held_out(5, 0))
    return ToxicityModel.fit(_read_documents(spark, sf_dir), labels)


def with_domains(docs: DataFrame) -> DataFrame:
    """Add a ``domain`` column that maps each source to its domain in the training mixture."""
    domain_cases = [
        when(col("source").isin(*sources), domain)
        for domain, sources in CURATED_DOMAINS.items()
    ]
    return with_result_columns(
        docs, domain=coalesce(*domain_cases, lit(GENERAL_DOMAIN))
    )


def relevance_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's similarity to those labelled high quality, relative to the full corpus."""
    docs = _read_documents(spark, sf_dir)
    high_quality_ids = (
        read_table(spark, sf_dir, "labels").filter(col("quality") == 1).select("doc_id")
    )
    target = join_by_key(
        docs, col("doc_id"), materialize(high_quality_ids, "target-ids"), "left_semi"
    )
    return cross_entropy_difference(docs, target)


def training_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample the training mixture, with one row per document for each epoch that uses it."""
    docs = with_domains(_read_documents(spark, sf_dir, "lang", "source"))
    mixture = mix_sources(docs, TRAINING_RECIPE)
    return mixture.select("doc_id", "domain", "lang", "source", "epoch", "n_tokens")


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text statistics, perplexity and whether it passes the quality rules."""
    base_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    results = perplexity_filter(_read_documents(spark, sf_dir, "lang"))
    shape_model_cols = ["perplexity", "min_perplexity", "max_perplexity"]
    word_model_cols = ["word_perplexity", "min_word_perplexity", "max_word_perplexity"]
    return results.select(
        "doc_id", *base_cols, "kept", *shape_model_cols, *word_model_cols
    )


def duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's group of near duplicates, and whether it is the one that stays."""
    return near_duplicate_groups(_read_documents(spark, sf_dir))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of the ids from training."""
    scored = train_toxicity_model(spark, sf_dir).score(_read_documents(spark, sf_dir))
    return scored.select(
        "doc_id", _is_held_out(5, 0), *_prediction_columns("toxicity"), "n_windows"
    )


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language (``rejected`` if undetermined), holding out a quarter of ids."""
    docs = _read_documents(spark, sf_dir, "lang")
    held_out = _is_held_out(4, 2)
    predictions = LanguageIdentifier.fit(docs.filter(~held_out)).identify(
        docs.drop("lang")
    )
    return predictions.select(
        "doc_id",
        held_out,
        col("closest_language").alias("lang_pred"),
        col("confidence").alias("score"),
        (col("language") == UNDETERMINED).alias("rejected"),
        "cross_entropy",
    )


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scan each document for credentials; the counts and digest cover only the generic kinds."""
    kinds = [rule.kind for rule in GENERIC_RULES]
    return scan_secrets(_read_documents(spark, sf_dir)).select(
        "doc_id", *_span_summary_columns("secrets", kinds)
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out a third of the ids."""
    docs = _read_documents(spark, sf_dir)
    held_out = _is_held_out(3, 1)
    model = CompressionClassifier.fit(
        docs, _read_training_labels(spark, sf_dir, "quality", held_out)
    )
    return model.score(docs).select(
        "doc_id", held_out, *_prediction_columns("quality"), "size_difference"
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure each document's benchmark contamination and summarize the matching items."""
    leaks = find_leaks(
        _read_documents(spark, sf_dir), read_table(spark, sf_dir, "benchmark")
    )
    return leaks.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def personal_data_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find personal identifiers and sensitive terms; the counts and digest cover only identifiers."""
    docs = _read_documents(spark, sf_dir)
    findings = Sanitiser.fit(docs).find(docs)
    return findings.select(
        "doc_id", *_span_summary_columns("personal_data", IDENTIFIER_KINDS)
    )
