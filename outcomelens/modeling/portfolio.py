"""Portfolio risk reports for investors, built from scored companies."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from outcomelens.functions.numbers import finite_or
from outcomelens.functions.risk import RISK_BANDS
from outcomelens.functions.sql import aggregate, with_columns
from outcomelens.modeling.attribution import Explainer
from outcomelens.modeling.linear_model import LinearModel
from outcomelens.modeling.scoring import with_risk
from outcomelens.schema import NAME, TARGET, get_row_key


def get_riskiest_per_sector(
    companies_df: DataFrame, model: LinearModel, k: int = 10
) -> DataFrame:
    """Return each sector's ``k`` riskiest companies that have not failed, with the top risk driver for each.

    Spark limits each sector to ``k`` rows per task before the shuffle, and only the top rows are explained.
    """
    key_columns = get_row_key(companies_df)
    order_by = ", ".join(["round(log_odds, 9) DESC", *key_columns])
    candidates_df = with_risk(companies_df.filter(f"({TARGET} = 1) IS NOT TRUE"), model)
    ranked_df = with_columns(
        candidates_df,
        rank_no=f"row_number() OVER (PARTITION BY coalesce(sector, 'unknown') ORDER BY {order_by})",
    )
    explained_df = Explainer.against(companies_df, model).with_ranked(
        ranked_df.filter(f"rank_no <= {k}"), 1, ["raising"]
    )
    return explained_df.selectExpr(
        "coalesce(sector, 'unknown') AS sector",
        "rank_no",
        *key_columns,
        NAME,
        "failure_probability",
        "get(raising_features, 0) AS main_driver",
    )


def summarize_risk(scored_df: DataFrame) -> DataFrame:
    """Aggregate risk band counts and funding at risk by sector and stage; a null in either marks a rollup total."""
    cleaned_df = with_columns(
        scored_df,
        sector="coalesce(sector, 'unknown')",
        stage="coalesce(stage, 'unknown')",
        funding=f"greatest({finite_or('funding_total_usd', '0D')}, 0D)",
    )
    agg_exprs = {
        "company_count": "count(*)",
        **{
            f"{band}_count": f"count_if(risk_band = '{band}')"
            for band in reversed(RISK_BANDS)
        },
        "mean_probability": "sum(failure_probability)",
        "funding_usd": "sum(funding)",
        "funding_at_risk_usd": "sum(funding * failure_probability)",
    }
    # Pre-aggregate before the rollup to avoid tripling the company rows.
    grouped_df = aggregate(cleaned_df, ["sector", "stage"], **agg_exprs)
    rollup_df = grouped_df.rollup("sector", "stage").agg(
        *(expr(f"sum({name}) AS {name}") for name in agg_exprs)
    )
    return with_columns(rollup_df, mean_probability="mean_probability / company_count")
