"""Job that computes feature attributions for each company's score and writes the chart data."""

from pyspark.sql import DataFrame, SparkSession

from outcomelens.modeling import attribution
from outcomelens.modeling.attribution import CHART_ENTRIES, Explainer
from outcomelens.modeling.linear_model import LinearModel
from outcomelens.operators.splits import SEED, uniform_sample
from outcomelens.operators.vectors import with_vectors
from outcomelens.plans.result import JobResult
from outcomelens.schema import NAME, VECTOR_COLUMN, get_row_key
from outcomelens.session import run_concurrently
from outcomelens.sources import files
from outcomelens.sources.inputs import read_companies, read_vectors
from outcomelens.sources.scratch import cached
from outcomelens.sources.tables import write_table


def explain_companies(
    spark: SparkSession,
    table: str,
    model: LinearModel,
    output: str,
    *,
    vectors: str | None = None,
    background_size: int | None = None,
    seed: int = SEED,
) -> JobResult:
    """Decompose scores into additive contributions and write one explanation per company to ``documents.json``.

    The feature list comes from the saved model. The background dataset is the whole table, or a
    uniform sample of ``background_size`` companies. Chart data is written to ``importance_chart``,
    ``distribution_chart`` and ``waterfall_chart``; the ``importance`` table covers all features.
    """
    companies = read_companies(spark, table, model.columns(), spread=True)
    id_columns = [
        *get_row_key(companies),
        *([NAME] if NAME in companies.columns else []),
    ]
    input_columns = model.columns()
    if model.reads_vector:
        companies, input_columns = with_vectors(
            companies, read_vectors(spark, vectors)
        ), [*input_columns, VECTOR_COLUMN]

    # Cache the table so the four passes below parse and join it only once.
    with cached(companies.select(*id_columns, *input_columns)) as companies:
        background = (
            uniform_sample(companies, background_size, seed)
            if background_size
            else companies
        )
        explainer = Explainer.against(background, model)
        explanations, _ = run_concurrently(
            spark,
            lambda: _write_local_explanations(companies, id_columns, explainer, output),
            lambda: _write_global_explanations(companies, explainer, output),
        )
    return JobResult(
        explanations, {"model_mode": model.mode, "base_value": explainer.base_value}
    )


def _write_local_explanations(
    companies: DataFrame, id_columns: list[str], explainer: Explainer, output: str
) -> DataFrame:
    top_contributions = explainer.with_ranked(companies, CHART_ENTRIES).select(
        *id_columns, "base_value", "log_odds", "strongest_features", "strongest_values"
    )
    ranked = write_table(top_contributions, files.join(output, "ranked"))
    explanations = attribution.explanations(ranked)
    run_concurrently(
        companies.sparkSession,
        lambda: write_table(explanations, files.join(output, "documents.json")),
        lambda: write_table(
            explainer.waterfall(ranked), files.join(output, "waterfall_chart")
        ),
    )
    return explanations


def _write_global_explanations(
    companies: DataFrame, explainer: Explainer, output: str
) -> None:
    importance = write_table(
        explainer.importance(companies), files.join(output, "importance")
    )
    distribution = explainer.distribution(
        companies, attribution.get_top_features(importance)
    )
    importance_chart = attribution.importance_chart(importance, explainer.model)
    run_concurrently(
        companies.sparkSession,
        lambda: write_table(importance_chart, files.join(output, "importance_chart")),
        lambda: write_table(distribution, files.join(output, "distribution_chart")),
    )
