"""Command-line interface, run as ``python -m outcomelens <job> ...`` or through ``spark-submit``.

Each job's arguments are derived from its function signature, so the two stay in sync.
"""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from dataclasses import replace
from typing import Any

from pyspark.sql import SparkSession

from outcomelens.errors import (
    MissingColumnsError,
    MissingInputError,
    StepFailedError,
    UnusableDataError,
)
from outcomelens.modeling.encoders import load_encoder
from outcomelens.modeling.feature_sets import FEATURE_SETS
from outcomelens.modeling.linear_model import LinearModel
from outcomelens.plans import (
    encoding,
    enrichment,
    evaluation,
    explanation,
    health,
    preparation,
    runs,
    scoring,
    training,
)
from outcomelens.plans.result import JobResult
from outcomelens.session import build_session
from outcomelens.sources import inputs
from outcomelens.streaming import holdouts, raw_feed, requests
from outcomelens.streaming.runner import FileStreamSource

JOBS = {
    "prepare": preparation.prepare_companies,
    "prepare-exports": preparation.prepare_exports,
    "ingest-exports": preparation.ingest_exports,
    "convert": preparation.convert_table,
    "health": health.check_health,
    "merge": enrichment.merge_external_sources,
    "refresh": enrichment.refresh_external_companies,
    "enrich": enrichment.enrich_companies,
    "encode": encoding.encode_companies,
    "attach-vectors": encoding.attach_vectors,
    "split": training.split_companies,
    "train": training.train_model,
    "fit-final": training.fit_final_model,
    "cross-validate": training.cross_validate,
    "compare-features": training.compare_feature_sets,
    "run-enriched": runs.run_enriched,
    "run-embedding": runs.run_embedding,
    "run-prediction": runs.run_prediction,
    "evaluate": evaluation.evaluate_models,
    "measure-holdouts": evaluation.measure_holdouts,
    "compare-holdouts": evaluation.compare_holdouts,
    "score": scoring.score_companies,
    "score-requests": scoring.score_requests,
    "predict-unlabelled": scoring.predict_unlabelled,
    "normalize-requests": scoring.normalize_requests,
    "explain": explanation.explain_companies,
    "stream-scores": requests.score_arrivals,
    "stream-bands": requests.count_daily_bands,
    "stream-watch-list": requests.watch_companies,
    "stream-enrich": requests.enrich_arrivals,
    "stream-prepare": raw_feed.prepare_arrivals,
    "stream-feed-health": raw_feed.monitor_feed,
    "stream-metrics": holdouts.track_metrics,
}

# Loaders that resolve a command-line location or name to the object the job parameter expects.
_LOADERS: dict[str, Callable[[SparkSession, Any], Any]] = {
    "status_labels": inputs.read_status_labels,
    "state_regions": inputs.read_state_regions,
    "delivery": inputs.read_external_records,
    "external": enrichment.read_external_companies,
    "models": lambda spark, locations: [
        LinearModel.load(spark, location) for location in locations
    ],
}
_ARGUMENT_OPTIONS: dict[str, dict[str, Any]] = {
    "features": {"choices": list(FEATURE_SETS)},
    "background_size": {"type": int},
    **dict.fromkeys(
        ("sources", "external_sources", "delivery", "models", "text_columns"),
        {"nargs": "+"},
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print its report."""
    args = vars(_build_parser().parse_args(argv))
    job = JOBS[args.pop("job")]
    spark = SparkSession.getActiveSession() or build_session()
    try:
        result = job(spark, **_load_arguments(spark, args))
    except (
        MissingInputError,
        MissingColumnsError,
        UnusableDataError,
        StepFailedError,
        FileExistsError,
    ) as error:
        raise SystemExit(f"error: {error}") from error
    if isinstance(result, JobResult):
        print(json.dumps(result.report or {"rows": result.table.count()}, indent=2))
    else:
        print(json.dumps({"table": result.location}, indent=2))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "outcomelens", description="Predict and explain company failure with Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_argument(subparser, parameter)
    return parser


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    options = dict(_ARGUMENT_OPTIONS.get(parameter.name, {}))
    if isinstance(parameter.default, bool):
        options.update(
            action=argparse.BooleanOptionalAction, help=f"default: {parameter.default}"
        )
    elif isinstance(parameter.default, int | float):
        options.update(
            type=type(parameter.default), help=f"default: {parameter.default}"
        )
    is_required = parameter.default is parameter.empty
    parser.add_argument(
        parameter.name if is_required else "--" + parameter.name.replace("_", "-"),
        **options,
    )
    if parameter.name == "model":
        parser.add_argument(
            "--mode", help="which model to use, if the location holds several"
        )
    if parameter.name == "features":
        parser.set_defaults(features=parameter.default.mode)
        parser.add_argument(
            "--vector-dimensions",
            type=int,
            help="the width of the text vectors, if it is not 384",
        )
        parser.add_argument(
            "--min-category-rows",
            type=int,
            help="pool the category values that are rarer than this",
        )
    if parameter.name == "encoder":
        parser.add_argument(
            "--dimensions",
            type=int,
            help="the width of the encoder's vectors, if it is not 384",
        )
    if parameter.name == "arrivals":
        parser.add_argument(
            "--poll-interval",
            help="keep running and look for files this often, e.g. '1 minute'",
        )
        parser.add_argument("--files-per-batch", type=int)


def _load_arguments(spark: SparkSession, args: dict[str, Any]) -> dict[str, Any]:
    kwargs = {
        name: _LOADERS[name](spark, value) if name in _LOADERS else value
        for name, value in args.items()
    }

    def pop_options(*names: str) -> dict[str, Any]:
        return {name: kwargs.pop(name) for name in names if name in kwargs}

    if "model" in kwargs:
        kwargs["model"] = LinearModel.load(
            spark, kwargs["model"], **pop_options("mode")
        )
    if "encoder" in kwargs:
        kwargs["encoder"] = load_encoder(
            spark, kwargs["encoder"], **pop_options("dimensions")
        )
    if "features" in kwargs:
        overrides = pop_options("vector_dimensions", "min_category_rows")
        kwargs["features"] = replace(FEATURE_SETS[kwargs["features"]], **overrides)
    if "arrivals" in kwargs:
        kwargs["arrivals"] = FileStreamSource(
            kwargs["arrivals"], **pop_options("poll_interval", "files_per_batch")
        )
    return kwargs
