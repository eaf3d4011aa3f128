"""End-to-end tests for the pipelines from raw data to trained model, and for the CLI."""

import itertools
import json
import math
from pathlib import Path

import pytest

from outcomelens import cli
from outcomelens.errors import StepFailedError
from outcomelens.operators.companies import with_numeric_features
from outcomelens.plans.runs import run_embedding, run_enriched
from outcomelens.queries.training import (
    run_raw_to_embedding_model,
    run_raw_to_enriched_model,
)
from outcomelens.sources.tables import create_small_dataframe, write_table
from tests.brute_force import compute_pairwise_auc
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    ("query", "single_signal"),
    [
        (run_raw_to_enriched_model, "relationships"),
        (run_raw_to_embedding_model, "funding_total_usd"),
    ],
)
def test_holdout_auc_is_comparable_to_best_single_feature(
    spark, rough, query, single_signal
):
    predictions = (
        query(spark, rough.location)
        .join(
            with_numeric_features(rough.raw_companies()).select(
                "row_id", single_signal
            ),
            "row_id",
        )
        .toPandas()
    )
    holdout = predictions[predictions.is_test]
    assert predictions.row_id.is_unique and len(holdout) == math.ceil(
        len(predictions) / 5
    )
    single_feature_auc = compute_pairwise_auc(
        holdout.true_label, -holdout[single_signal].fillna(0)
    )
    assert (
        compute_pairwise_auc(holdout.true_label, holdout.failure_probability)
        >= single_feature_auc - 0.05
    )


def test_raw_text_and_status_wording_do_not_leak_into_model(
    spark, tiny, stored, output
):
    def run_pipeline(name: str, statuses: list[str | None], leak: bool):
        """Run the embedding pipeline on synthetic rows with duplicates, missing names or labels and invalid funding."""
        rows = [
            (
                n,
                f"Firm {n % 50}" if n % 9 else None,
                status,
                f"{n}e4" if n % 7 else "1,0",
                status if leak else None,
            )
            for n, status in zip(range(90), itertools.cycle(statuses))
        ]
        schema = "row_id bigint, name string, status string, funding_total_usd string, description string"
        raw_df = create_small_dataframe(spark, rows, schema)
        return run_embedding(
            spark, stored(raw_df), tiny.encoder(), f"{output}/{name}"
        ).table.toArrow()

    leaky_input_result = run_pipeline(
        "telling", ["closed", "acquired", "stalled"], leak=True
    )
    assert_same_rows(
        run_pipeline("silent", ["dead", " LIVE", None], leak=False), leaky_input_result
    )
    comparison = json.loads(
        Path(output, "silent", "train", "comparison.json").read_text()
    )
    assert "runway_months" in comparison["dropped_all_null_numeric_columns"]
    assert (
        json.loads(Path(output, "silent", "encode", "metadata.json").read_text())[
            "rows"
        ]
        == leaky_input_result.num_rows
    )


def test_failed_run_reports_step_and_resume_matches_full_rerun(spark, tiny, output):
    raw_path = tiny.path("raw_companies")
    external_path = tiny.path("external_companies")
    with pytest.raises(StepFailedError) as exc_info:
        run_enriched(spark, raw_path, f"{output}/absent", output)
    assert exc_info.value.step == "merge"
    assert not Path(output, "enrich").exists()

    prepared_files = sorted(Path(output, "prepare", "companies").iterdir())
    resumed = run_enriched(
        spark, raw_path, external_path, output, resume=True
    ).table.toArrow()
    assert sorted(Path(output, "prepare", "companies").iterdir()) == prepared_files
    assert_same_rows(
        run_enriched(spark, raw_path, external_path, output).table.toArrow(), resumed
    )
    assert resumed.num_rows == spark.read.parquet(f"{output}/prepare/companies").count()


def test_resume_reruns_steps_with_changed_inputs_or_settings(
    spark, tiny, output, tmp_path
):
    def resume_and_summarize(**settings):
        with pytest.raises(StepFailedError, match="merge"):
            run_enriched(
                spark, source, f"{output}/absent", output, resume=True, **settings
            )
        return tuple(
            spark.read.parquet(f"{output}/prepare/companies")
            .selectExpr(*summary_exprs)
            .first()
        )

    source = str(tmp_path / "raw")
    summary_exprs = ("count(*)", "max(company_age_years + founded_year)")
    write_table(tiny.table("raw_companies").limit(30), source)
    subset_count, _ = resume_and_summarize()
    write_table(tiny.table("raw_companies"), source)
    full_count, _ = resume_and_summarize()
    assert subset_count <= 30 < full_count
    assert resume_and_summarize(as_of_year=2030) == (full_count, 2030)


@pytest.mark.parametrize("job", cli.JOBS)
def test_every_job_has_help(job, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([job, "--help"])
    assert exc_info.value.code == 0 and job in capsys.readouterr().out


def test_cli_runs_job_and_prints_report(spark, tiny, output, capsys):
    inputs = [tiny.path("startup_profiles"), tiny.path("model_terms")]
    cli.main(
        ["explain", *inputs, output, "--mode", "baseline", "--background-size", "20"]
    )
    assert json.loads(capsys.readouterr().out)["model_mode"] == "baseline"
    assert (
        spark.read.json(f"{output}/documents.json").count() == tiny.profiles().count()
    )
    with pytest.raises(SystemExit, match="several models"):
        cli.main(["score", *inputs, output])
