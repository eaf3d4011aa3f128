"""Jobs that score company tables and JSON requests with a saved model."""

from pyspark.sql import DataFrame, SparkSession

from outcomelens.functions.sql import with_columns
from outcomelens.modeling import serving
from outcomelens.modeling.encoders import TextEncoder
from outcomelens.modeling.linear_model import LinearModel
from outcomelens.modeling.scoring import with_risk
from outcomelens.operators.companies import deduplicate_by_name, build_model_input
from outcomelens.operators.joins import Lookup
from outcomelens.operators.labels import (
    IS_LABELLED,
    is_outcome_stage,
    label_source,
    with_label,
)
from outcomelens.operators.requests import build_serving_input
from outcomelens.plans.result import JobResult
from outcomelens.schema import AS_OF_YEAR, RAW_FIELDS, STORED_NAMES, TARGET, get_row_key
from outcomelens.sources import files
from outcomelens.sources.csv_files import CsvFiles
from outcomelens.sources.inputs import (
    extract_raw_records,
    read_companies,
    read_raw_companies,
    read_requests,
    read_vectors,
)
from outcomelens.sources.tables import infer_table_format, write_table
from outcomelens.vocabulary import STATE_REGIONS, STATUS_LABELS


def score_companies(
    spark: SparkSession,
    table: str,
    model: LinearModel,
    output: str,
    *,
    vectors: str | None = None,
) -> JobResult:
    """Write ``scores`` for every company, imputing missing values as in training."""
    companies = read_companies(spark, table, model.columns())
    log_odds_columns = (
        ("has_vector", "log_odds", "text_log_odds")
        if model.reads_vector
        else ("log_odds",)
    )
    scores = with_risk(companies, model, read_vectors(spark, vectors)).selectExpr(
        *get_row_key(companies),
        *log_odds_columns,
        "failure_probability",
        "predicted_label",
        "risk_band",
    )
    return JobResult(write_table(scores, files.join(output, "scores")))


def score_requests(
    spark: SparkSession,
    requests: str,
    model: LinearModel,
    output: str,
    *,
    encoder: TextEncoder | None = None,
    external: DataFrame | None = None,
    explain: bool = False,
    impute_gaps: bool = False,
    stored_names: bool = False,
    id_field: str | None = None,
) -> JobResult:
    """Score JSON records and write one nested document each, with risk band and reasons, to ``documents.json``.

    The same results are written to the ``requests/kind=accepted`` partition; payloads that are not JSON objects
    go to ``requests/kind=quarantine``. An enriched model requires the ``external`` companies. With ``explain``,
    each record's top contributors are written to ``explanations.json``. Missing values default to zero, or are
    imputed as in training with ``impute_gaps``. Set ``stored_names`` if the records name their flags
    ``has_roundA`` to ``has_roundD``, and ``id_field`` if they provide their own IDs.
    """
    serving_model = model if impute_gaps else model.for_serving()
    options = {"external": external, "stored_names": stored_names, "explain": explain}
    records = read_requests(spark, requests, id_field=id_field)
    scored_df = _write_requests(
        serving.predictions(records, serving_model, encoder, **options), output
    )
    write_table(
        serving.build_prediction_documents(scored_df),
        files.join(output, "documents.json"),
    )
    if explain:
        write_table(
            serving.build_explanation_documents(scored_df),
            files.join(output, "explanations.json"),
        )
    return JobResult(
        scored_df.filter("kind = 'accepted'").select("request_id", "prediction.*")
    )


def predict_unlabelled(
    spark: SparkSession,
    source: str,
    model: LinearModel,
    output: str,
    *,
    status_labels: Lookup = STATUS_LABELS,
    state_regions: Lookup = STATE_REGIONS,
    as_of_year: int = AS_OF_YEAR,
) -> JobResult:
    """Score the companies in a raw list that have no labelled row, using each company's first row.

    The rows are written to ``records.jsonl`` and then scored as regular requests, with ``row_id``
    as the request ID. Stage values that leak the outcome are dropped.
    """
    is_csv = infer_table_format(source) == "csv"
    raw_df = (
        extract_raw_records(CsvFiles.read(spark, source))
        if is_csv
        else read_raw_companies(spark, source)
    )
    df = with_label(raw_df, status_labels, label_source(raw_df)).selectExpr(
        *get_row_key(raw_df), *RAW_FIELDS, TARGET
    )
    unlabelled_df = deduplicate_by_name(
        df, labelled_rows=f"count_if({IS_LABELLED})"
    ).filter("labelled_rows = 0")
    companies = build_model_input(
        unlabelled_df,
        state_regions,
        drop_stage=is_outcome_stage("stage"),
        as_of_year=as_of_year,
    )
    records_path = files.join(output, "records.jsonl")
    write_table(companies.drop(TARGET).withColumnsRenamed(STORED_NAMES), records_path)
    id_field, *extra_keys = get_row_key(raw_df)
    return score_requests(
        spark,
        records_path,
        model,
        output,
        stored_names=True,
        id_field=None if extra_keys else id_field,
    )


def normalize_requests(
    spark: SparkSession, requests: str, output: str, *, stored_names: bool = False
) -> JobResult:
    """Write typed records to ``requests/kind=accepted`` and invalid payloads to ``requests/kind=quarantine``."""
    written_df = _write_requests(
        build_serving_input(read_requests(spark, requests), stored_names=stored_names),
        output,
    )
    return JobResult(written_df.drop("rejected_payload", "kind"))


def _write_requests(requests: DataFrame, output: str) -> DataFrame:
    tagged_df = with_columns(requests, kind="IF(is_valid, 'accepted', 'quarantine')")
    return write_table(tagged_df, files.join(output, "requests"), partition_by="kind")
