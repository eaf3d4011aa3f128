"""Score JSON requests and monitor training-serving skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from outcomelens.errors import MissingInputError
from outcomelens.functions import risk
from outcomelens.functions.json_fields import as_json_value
from outcomelens.functions.sql import (
    aggregate,
    double,
    identifier,
    string,
    with_columns,
)
from outcomelens.functions.text import concat_texts, normalize_text
from outcomelens.modeling.attribution import (
    NEGLIGIBLE_CONTRIBUTION,
    TOP_CONTRIBUTORS,
    Explainer,
    top_contributors,
)
from outcomelens.modeling.encoders import TextEncoder
from outcomelens.modeling.linear_model import LinearModel
from outcomelens.modeling.scoring import with_log_odds, with_risk
from outcomelens.operators.external import with_external_features
from outcomelens.operators.joins import as_lookup, with_lookup
from outcomelens.operators.requests import parse_request_fields
from outcomelens.operators.rules import (
    RULE_CATEGORICAL_COLUMNS,
    RULE_NUMERIC_COLUMNS,
    reason_messages_sql,
    with_reasons,
)
from outcomelens.schema import (
    CATEGORICAL_COLUMNS,
    EXTERNAL_FEATURES,
    NAME,
    TEXT_COLUMNS,
)

DISPLAY_NAME = f"coalesce({NAME}, 'Unknown Startup')"
PROBABILITY_DECIMALS = 4
PREDICTION_COLUMNS = (
    NAME,
    "model_mode",
    "predicted_label",
    "predicted_outcome",
    "failure_probability",
    "survival_probability",
)
REASON_COLUMNS = ("top_risk_factors", "positive_signals", "recommendations")

# Request fields that are echoed unchanged in the prediction's input summary.
SUMMARY_FIELDS = (
    "sector",
    "stage",
    "region",
    "funding_total_usd",
    "funding_rounds",
    "milestones",
    "relationships",
    "avg_participants",
    "company_age_years",
    "has_vc",
    "has_angel",
    "is_top500",
)


def parse_model_fields(
    requests: DataFrame,
    model: LinearModel,
    numbers: Sequence[str] = (),
    texts: Sequence[str] = (),
    *,
    echoed: Sequence[str] = (),
    stored_names: bool = False,
) -> DataFrame:
    """Parse the request fields required by the model, plus any extra fields in ``numbers`` and ``texts``."""
    numeric_inputs, text_inputs = (
        _get_request_input_columns(model, kind) for kind in ("num", "cat")
    )
    text_inputs += [
        *(TEXT_COLUMNS if model.reads_vector else ()),
        *([NAME] if model.reads_external else ()),
    ]
    return parse_request_fields(
        requests,
        [*numeric_inputs, *numbers],
        [*text_inputs, *texts],
        echoed=echoed,
        stored_names=stored_names,
    )


def require_external_data(model: LinearModel, external: DataFrame | None) -> None:
    """Raise if a required external table is missing, to avoid scoring every company as unmatched."""
    if model.reads_external and external is None:
        raise MissingInputError(
            f"The {model.mode} model reads external features, so it needs the external table"
        )


def with_request_scores(
    fields: DataFrame, model: LinearModel, encoder: TextEncoder | None = None
) -> DataFrame:
    """Apply ``with_risk`` to ``parse_model_fields`` output, encoding the text first if the model uses embeddings."""
    if model.reads_vector:
        if encoder is None:
            raise MissingInputError(
                f"The {model.mode} model reads text vectors, so it needs an encoder"
            )
        fields = encoder.encode(
            fields, concat_texts(TEXT_COLUMNS, collapse=False), "double"
        )
    return with_risk(fields, model)


def predictions(
    requests: DataFrame,
    model: LinearModel,
    encoder: TextEncoder | None = None,
    *,
    external: DataFrame | None = None,
    stored_names: bool = False,
    explain: bool = False,
) -> DataFrame:
    """Return one row per request, with a ``prediction`` if it is valid or a ``rejected_payload`` otherwise.

    Missing values are imputed with the model's fill values; pass ``model.for_serving()`` to use zeros.
    External features come from ``external``, which must have one row per ``name_key``. Each prediction
    includes reasons and an input summary with each field's raw JSON. With ``explain``, it also includes
    the top contributors relative to the training data. Deduplication runs last, on the smaller output rows.
    """
    texts = [NAME, *RULE_CATEGORICAL_COLUMNS]
    fields = parse_model_fields(
        requests,
        model,
        RULE_NUMERIC_COLUMNS,
        texts,
        echoed=SUMMARY_FIELDS,
        stored_names=stored_names,
    )
    scored = with_reasons(
        with_request_scores(
            _enrich_if_required(fields, model, external), model, encoder
        )
    )
    detail_columns = [
        "log_odds",
        *(("has_external_match", "record_id") if model.reads_external else ()),
    ]
    if explain:
        scored = Explainer.against_training(model).with_ranked(
            scored, TOP_CONTRIBUTORS, tie="feature"
        )
        detail_columns += ["base_value", f"{top_contributors()} AS top_contributors"]
    prediction_expr = f"""struct(
        {DISPLAY_NAME} AS {NAME},
        {string(model.mode)} AS model_mode,
        predicted_label,
        {risk.predicted_outcome("predicted_label")} AS predicted_outcome,
        round(failure_probability, {PROBABILITY_DECIMALS}) AS failure_probability,
        round(1 - failure_probability, {PROBABILITY_DECIMALS}) AS survival_probability,
        risk_band,
        {", ".join([*REASON_COLUMNS, *detail_columns])},
        as_sent AS input_summary)"""
    return scored.selectExpr(
        "request_id",
        "requested_at",
        "is_valid",
        f"IF(is_valid, {prediction_expr}, NULL) AS prediction",
        "rejected_payload",
    ).dropDuplicates(["request_id"])


def build_prediction_documents(scored: DataFrame) -> DataFrame:
    """Convert valid ``predictions`` rows to nested documents with human-readable reason messages."""
    reasoning = ", ".join(
        f"{reason_messages_sql(f'prediction.{column}')} AS {column}"
        for column in REASON_COLUMNS
    )
    summary = ", ".join(
        f"{as_json_value(f'prediction.input_summary.{name}')} AS {name}"
        for name in SUMMARY_FIELDS
    )
    return scored.filter("is_valid").selectExpr(
        "request_id",
        *(f"prediction.{column}" for column in PREDICTION_COLUMNS),
        f"struct(prediction.risk_band, {reasoning}) AS reasoning",
        f"struct({summary}) AS input_summary",
    )


def build_explanation_documents(scored: DataFrame) -> DataFrame:
    """Convert valid rows from ``predictions(..., explain=True)`` to the company explanation schema."""
    return scored.filter("is_valid").selectExpr(
        "request_id",
        *(f"prediction.{column}" for column in (NAME, "base_value")),
        "prediction.log_odds AS approx_model_output",
        "prediction.top_contributors",
    )


def compute_serving_skew(
    requests: DataFrame,
    model: LinearModel,
    *,
    external: DataFrame | None = None,
    stored_names: bool = False,
) -> DataFrame:
    """Score requests that have missing fields with both serving (zero) and training imputation."""
    fields = _enrich_if_required(
        parse_model_fields(requests, model, stored_names=stored_names).filter(
            "is_valid"
        ),
        model,
        external,
    )
    missing_field_exprs = (
        f"IF({identifier(column)} IS NULL, {string(column)}, '')"
        for column in sorted(_get_request_input_columns(model))
    )
    scored = with_columns(
        fields,
        missing_fields=f"array_remove(array({', '.join([string(''), *missing_field_exprs])}), '')",
    )
    for prefix, variant in (("serving", model.for_serving()), ("training", model)):
        scored = with_columns(
            with_log_odds(scored, variant),
            **{f"{prefix}_probability": risk.probability("log_odds")},
        )
    probability_columns = ("serving_probability", "training_probability")
    deduplicated = scored.select(
        "request_id", "missing_fields", *probability_columns
    ).dropDuplicates(["request_id"])
    return with_columns(
        deduplicated.filter("size(missing_fields) > 0"),
        serving_band=risk.risk_band(probability_columns[0]),
        training_band=risk.risk_band(probability_columns[1]),
        label_flips=" != ".join(map(risk.predicted_label, probability_columns)),
    )


def find_unseen_categories(requests: DataFrame, model: LinearModel) -> DataFrame:
    """Find request categories unknown to the model, suggesting a known spelling if only case or padding differs."""
    exact_key, normalized_key = (
        f"concat(column_name, '=', {value})"
        for value in ("category_value", normalize_text("category_value"))
    )
    terms = model.term_table(requests.sparkSession).filter("kind = 'cat'")
    known_categories = terms.selectExpr(
        "source_column AS column_name", "category AS category_value"
    ).dropna()
    exact_lookup = as_lookup(known_categories.selectExpr(exact_key, "true").distinct())
    spelling_lookup = as_lookup(
        aggregate(
            with_columns(known_categories, key=normalized_key),
            ["key"],
            spelling="min(category_value)",
        )
    )

    fields = parse_request_fields(requests, texts=CATEGORICAL_COLUMNS)
    category_values = fields.unpivot(
        ["request_id", "requested_at"],
        list(CATEGORICAL_COLUMNS),
        "column_name",
        "category_value",
    )
    flagged = with_lookup(
        category_values, "is_known", exact_key, exact_lookup, "boolean"
    )
    unseen = aggregate(
        flagged.filter("category_value IS NOT NULL AND is_known IS NULL").distinct(),
        ["column_name", "category_value"],
        request_count="count(*)",
        first_requested_at="min(requested_at)",
        request_id="min(request_id)",
    )
    return with_lookup(
        unseen, "known_spelling", normalized_key, spelling_lookup, "string"
    ).drop("request_id")


def explain_requests(
    requests: DataFrame,
    explainer: Explainer,
    count: int = 5,
    *,
    external: DataFrame | None = None,
    stored_names: bool = False,
) -> DataFrame:
    """Return the features that most increase and most decrease each valid request's serving score."""
    serving_explainer = Explainer(explainer.model.for_serving())
    fields = parse_model_fields(
        requests, serving_explainer.model, stored_names=stored_names
    ).filter("is_valid")
    fields = _enrich_if_required(fields.distinct(), serving_explainer.model, external)
    conditions = {
        "raising": f"> {double(NEGLIGIBLE_CONTRIBUTION)}",
        "lowering": f"< {double(-NEGLIGIBLE_CONTRIBUTION)}",
    }
    feature_exprs = (
        f"filter({direction}_features, (name, place) -> {direction}_values[place] {condition}) AS {direction}_features"
        for direction, condition in conditions.items()
    )
    return serving_explainer.with_ranked(fields, count, list(conditions)).selectExpr(
        "request_id", "base_value", "log_odds", *feature_exprs
    )


def _get_request_input_columns(model: LinearModel, *kinds: str) -> list[str]:
    """Return the model's input columns that come from the request, excluding external features."""
    return [
        column for column in model.columns(*kinds) if column not in EXTERNAL_FEATURES
    ]


def _enrich_if_required(
    fields: DataFrame, model: LinearModel, external: DataFrame | None
) -> DataFrame:
    require_external_data(model, external)
    return with_external_features(fields, external) if model.reads_external else fields
