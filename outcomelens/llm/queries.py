"""Queries that run each corpus operator over a full table, given a Spark session and a data folder."""

from pyspark.sql import DataFrame, SparkSession

from outcomelens.functions.sql import double, string_literals
from outcomelens.llm import recipe
from outcomelens.llm.decontamination import with_benchmark_spans
from outcomelens.llm.jaccard_join import JaccardJoin
from outcomelens.llm.licenses import with_licenses
from outcomelens.llm.quality_classifier import (
    fit_quality_model,
    with_quality_score,
    with_statistics,
)
from outcomelens.llm.quality_rules import fit_language_references, with_quality_verdict
from outcomelens.llm.quotations import thread_messages, build_transcripts
from outcomelens.llm.secret_scan import PATTERN_KINDS, with_secrets
from outcomelens.llm.sharding import TEXT_BYTES, with_shards
from outcomelens.llm.toxicity import fit_toxicity_model, with_toxicity_score
from outcomelens.queries.folder import DataFolder
from outcomelens.sources.scratch import materialize

_QUALITY_HOLDOUT = "crc32(string(doc_id)) % 4 = 2"
_TOXICITY_HOLDOUT = "crc32(string(doc_id)) % 3 = 1"


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's probability of good quality, holding out a quarter of the labels from training."""
    features = materialize(
        with_statistics(_read_documents(spark, sf_dir)).select("doc_id", "statistics")
    )
    model = fit_quality_model(
        features, _read_training_labels(spark, sf_dir, "quality", _QUALITY_HOLDOUT)
    )
    return _select_predictions(with_quality_score(features, model), _QUALITY_HOLDOUT)


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's length, symbol and repetition counts, nearest-language distances and quality verdict."""
    documents = _read_documents(spark, sf_dir, "lang")
    return with_quality_verdict(documents, fit_language_references(documents)).drop(
        "text", "lang"
    )


def similarity_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, using a Jaccard similarity threshold of 0.9 on three-word shingles."""
    return (
        JaccardJoin(width=3, threshold=0.9)
        .components(_read_documents(spark, sf_dir))
        .drop("n_rows")
    )


def conversation_transcripts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Render all conversations as training text, in reply order and with quotes removed."""
    return build_transcripts(
        thread_messages(DataFolder(spark, sf_dir).table("conversations", spread=True))
    )


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarise the matching benchmark items."""
    scanned = with_benchmark_spans(
        _read_documents(spark, sf_dir), DataFolder(spark, sf_dir).table("benchmark")
    )
    return scanned.selectExpr(
        "*", "sort_array(array_distinct(array_compact(spans.item_id))) AS items"
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def shard_assignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by bytes while co-locating identical texts."""
    text_stats = (
        _read_documents(spark, sf_dir)
        .fillna("", "text")
        .selectExpr(
            "doc_id",
            f"{TEXT_BYTES} AS size",
            "crc32(text) AS text_crc32",
            "xxhash64(text) AS text_hash",
        )
    )
    return with_shards(
        materialize(text_stats), recipe.SHARDS, group="text_hash", size="size"
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, holding out a third of the labels from training."""
    documents = _read_documents(spark, sf_dir)
    model = fit_toxicity_model(
        documents, _read_training_labels(spark, sf_dir, "toxic", _TOXICITY_HOLDOUT)
    )
    return _select_predictions(
        with_toxicity_score(documents, model), _TOXICITY_HOLDOUT, "n_toxic_windows"
    )


def training_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample a corpus-sized mix weighted by domain, language and source, with one row per document occurrence."""
    mix = recipe.TRAINING_MIX.select(_read_documents(spark, sf_dir, "lang", "source"))
    return mix.selectExpr(
        "doc_id", "epoch", f"{recipe.DOMAIN} AS domain", "lang", "source", "n_tokens"
    )


def license_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's license mentions (the base columns) and all licenses whose wording it contains."""
    scanned = with_licenses(_read_documents(spark, sf_dir))
    return scanned.selectExpr(
        "*", "filter(matches, found -> found.kind = 'mention') AS base"
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.first_word) AS first_word",
        "array_max(base.first_word) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(sort_array(array_distinct(matches.label)), ',') AS labels",
        "score",
    )


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-document counts and a digest of pattern-matched secrets, plus the spans of all secrets."""

    def format_spans(secrets: str) -> str:
        return f"array_join(transform({secrets}, found -> concat_ws(':', found.kind, found.start, found.end)), ',')"

    pattern_matches = (
        f"filter(secrets, found -> found.kind IN ({string_literals(PATTERN_KINDS)}))"
    )
    return with_secrets(_read_documents(spark, sf_dir)).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(secrets, found -> found.kind = '{kind}'))) AS n_{kind}"
            for kind in PATTERN_KINDS
        ),
        f"sha2({format_spans(pattern_matches)}, 256) AS base_sha256",
        f"{format_spans('secrets')} AS spans",
    )


def _read_documents(spark: SparkSession, sf_dir: str, *extra_columns: str) -> DataFrame:
    return (
        DataFolder(spark, sf_dir)
        .table("documents", spread=True)
        .select("doc_id", "text", *extra_columns)
    )


def _read_training_labels(
    spark: SparkSession, sf_dir: str, column: str, holdout: str
) -> DataFrame:
    return (
        DataFolder(spark, sf_dir)
        .table("labels")
        .filter(f"NOT {holdout}")
        .selectExpr("doc_id", f"{column} AS label")
    )


def _select_predictions(
    scored: DataFrame, holdout: str, *extra_columns: str
) -> DataFrame:
    prediction_sql = f"int(score >= {double(recipe.SCORE_THRESHOLD)}) AS predicted"
    return scored.selectExpr(
        "doc_id", f"{holdout} AS held_out", "score", prediction_sql, *extra_columns
    )
