"""Streaming jobs that process scoring requests. Payloads are parsed before any shuffle."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from outcomelens.functions.risk import risk_band_ordinal, risk_band
from outcomelens.functions.sql import aggregate, with_columns
from outcomelens.functions.text import is_blank, name_key, trim_whitespace
from outcomelens.modeling.encoders import TextEncoder
from outcomelens.modeling.linear_model import LinearModel
from outcomelens.modeling.serving import (
    DISPLAY_NAME,
    PROBABILITY_DECIMALS,
    parse_model_fields,
    require_external_data,
    with_request_scores,
)
from outcomelens.operators.external import BEST_RECORD_COLUMNS, with_external_features
from outcomelens.operators.joins import filter_by_increment_keys
from outcomelens.operators.requests import parse_request_fields
from outcomelens.schema import NAME, SCORE_REQUESTS_SCHEMA
from outcomelens.sources import files
from outcomelens.sources.bucketed import BucketedTable
from outcomelens.sources.scratch import cached
from outcomelens.sources.versioned import VersionedTable
from outcomelens.streaming.runner import FileStreamSource, Sink, deduplicate_stream

# A scored request as a struct. The field order makes it sort by request time, then request ID.
_REQUEST_STRUCT = "struct(requested_at, request_id, failure_probability)"
_SCORE_COLUMNS = ("failure_probability", "predicted_label", "risk_band")

_BatchTransform = Callable[[DataFrame], DataFrame]


def score_arrivals(
    spark: SparkSession,
    arrivals: FileStreamSource,
    model: LinearModel,
    output: str,
    *,
    encoder: TextEncoder | None = None,
    external: DataFrame | None = None,
    stored_names: bool = False,
) -> VersionedTable:
    """Append each request's score to ``predictions``, and payloads that are not JSON objects to ``quarantine``."""
    predictions = VersionedTable(spark, files.join(output, "predictions"))
    quarantine = VersionedTable(spark, files.join(output, "quarantine"))
    requests, score_batch = _build_scoring_stream(
        spark, arrivals, model, output, encoder, external, stored_names
    )

    def write_batch(batch_id: int, batch: DataFrame) -> None:
        with cached(batch):
            scores = score_batch(batch.filter("is_valid")).selectExpr(
                "request_id",
                "requested_at",
                f"{DISPLAY_NAME} AS {NAME}",
                f"round(failure_probability, {PROBABILITY_DECIMALS}) AS failure_probability",
                "predicted_label",
                "risk_band",
            )
            predictions.append(batch_id, scores)
            quarantine.append(
                batch_id,
                batch.filter("NOT is_valid").select(
                    "request_id", "requested_at", "rejected_payload"
                ),
            )

    arrivals.run(output, predictions=Sink(requests, write_batch))
    return predictions


def count_daily_bands(
    spark: SparkSession,
    arrivals: FileStreamSource,
    model: LinearModel,
    output: str,
    *,
    encoder: TextEncoder | None = None,
    stored_names: bool = False,
) -> VersionedTable:
    """Maintain request counts per day and risk band in ``daily_bands``. Malformed payloads get the band 'invalid'."""
    table = VersionedTable(spark, files.join(output, "daily_bands"))
    parsed_df = parse_model_fields(
        arrivals.read(spark, SCORE_REQUESTS_SCHEMA, spread=True),
        model,
        stored_names=stored_names,
    )
    requests = with_request_scores(parsed_df, model.for_serving(), encoder).selectExpr(
        "request_id",
        "date(requested_at) AS request_day",
        "IF(is_valid, risk_band, 'invalid') AS risk_band",
        "IF(is_valid, failure_probability, NULL) AS failure_probability",
    )
    counts = aggregate(
        deduplicate_stream(requests, ["request_id"]),
        ["request_day", "risk_band"],
        request_count="count(*)",
        mean_probability="avg(failure_probability)",
    )
    arrivals.run(output, daily_bands=Sink.summary(counts, table))
    return table


def watch_companies(
    spark: SparkSession,
    arrivals: FileStreamSource,
    model: LinearModel,
    output: str,
    *,
    encoder: TextEncoder | None = None,
    external: DataFrame | None = None,
    stored_names: bool = False,
) -> VersionedTable:
    """Maintain ``watch_list`` with each company's latest score by request time and whether its risk band increased.

    Each row stores the company's two most recent requests, which is enough state to handle late data.
    """
    table = VersionedTable(spark, files.join(output, "watch_list"), [NAME])
    requests, score_batch = _build_scoring_stream(
        spark, arrivals, model, output, encoder, external, stored_names
    )

    def write_batch(batch_id: int, batch: DataFrame) -> None:
        with cached(batch):
            scored_df = score_batch(batch.filter(f"NOT {is_blank(NAME)}"))
            candidates = scored_df.selectExpr(
                f"{trim_whitespace(NAME)} AS {NAME}",
                f"{_REQUEST_STRUCT} AS request",
                "1L AS request_count",
            )
            if batch_id:
                existing_df = filter_by_increment_keys(
                    table.read(before=batch_id), candidates, NAME
                )
                stored_requests = existing_df.selectExpr(
                    NAME,
                    f"stack(2, {_REQUEST_STRUCT}, request_count, previous_request, 0L)",
                )
                candidates = candidates.union(stored_requests).filter(
                    "request IS NOT NULL"
                )
            table.upsert(batch_id, _build_watchlist_rows(candidates))

    arrivals.run(output, watch_list=Sink(requests, write_batch))
    return table


def enrich_arrivals(
    spark: SparkSession, arrivals: FileStreamSource, external: DataFrame, output: str
) -> VersionedTable:
    """Join valid requests to their ``external`` features (one row per company) and append them to ``enriched``.

    Lookups use a copy of that table in the ``external`` subfolder, bucketed by a hash of the name. Each
    micro-batch reads only the buckets it needs, and a restart reuses the copy unless the table has changed.
    """
    table = VersionedTable(spark, files.join(output, "enriched"))
    enrich = _build_enrichment_transform(external, output)
    parsed_df = parse_request_fields(
        arrivals.read(spark, SCORE_REQUESTS_SCHEMA, spread=True), texts=[NAME]
    )
    requests = parsed_df.filter("is_valid").select("request_id", "requested_at", NAME)

    def write_batch(batch_id: int, batch: DataFrame) -> None:
        with cached(batch):
            table.append(batch_id, enrich(batch))

    arrivals.run(
        output, enriched=Sink(deduplicate_stream(requests, ["request_id"]), write_batch)
    )
    return table


def _build_scoring_stream(
    spark: SparkSession,
    arrivals: FileStreamSource,
    model: LinearModel,
    output: str,
    encoder: TextEncoder | None,
    external: DataFrame | None,
    stored_names: bool,
) -> tuple[DataFrame, _BatchTransform]:
    """Return the deduplicated request stream and a per-batch transform that completes any remaining scoring.

    Requests are scored before deduplication to avoid shuffling their features. For models that use external
    data, scoring is deferred to the micro-batch, which can look up only the names it contains and
    distribute skewed keys across all tasks.
    """
    require_external_data(model, external)
    requests = arrivals.read(spark, SCORE_REQUESTS_SCHEMA, spread=True)
    serving_model = model.for_serving()
    parsed_df = parse_model_fields(
        requests, model, texts=[NAME], stored_names=stored_names
    )
    if model.reads_external:
        enrich = _build_enrichment_transform(external, output)
        return deduplicate_stream(
            parsed_df, ["request_id"]
        ), lambda batch: with_request_scores(enrich(batch), serving_model, encoder)
    scored_df = with_request_scores(parsed_df, serving_model, encoder)
    scores = scored_df.select(
        "request_id",
        "requested_at",
        "is_valid",
        "rejected_payload",
        NAME,
        *_SCORE_COLUMNS,
    )
    return deduplicate_stream(scores, ["request_id"]), lambda batch: batch


def _build_enrichment_transform(external: DataFrame, output: str) -> _BatchTransform:
    lookup_table = BucketedTable.of(
        external.select("name_key", *BEST_RECORD_COLUMNS),
        "name_key",
        files.join(output, "external"),
    )
    join_key_expr = f"{name_key(NAME)} AS name_key"
    return lambda batch: with_external_features(
        batch, lookup_table.rows_for(batch.selectExpr(join_key_expr))
    )


def _build_watchlist_rows(candidates: DataFrame) -> DataFrame:
    """Aggregate candidate requests to one row per company. Both join inputs reduce hot keys before the shuffle."""
    ranked_df = with_columns(
        candidates, age=f"row_number() OVER (PARTITION BY {NAME} ORDER BY request DESC)"
    )
    recent_requests = aggregate(
        ranked_df.filter("age <= 2"),
        [NAME],
        latest="max(request)",
        previous_request="max(IF(age = 2, request, NULL))",
    )
    counts = aggregate(candidates, [NAME], request_count="sum(request_count)")
    band, previous_band = (
        risk_band(f"{request}.failure_probability")
        for request in ("latest", "previous_request")
    )
    return recent_requests.join(counts, NAME).selectExpr(
        NAME,
        "latest.request_id",
        "latest.requested_at",
        "latest.failure_probability",
        f"{band} AS risk_band",
        f"{previous_band} AS previous_band",
        f"coalesce({risk_band_ordinal(band)} > {risk_band_ordinal(previous_band)}, false) AS band_rose",
        "request_count",
        "previous_request",
    )
