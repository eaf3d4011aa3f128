"""End-to-end pipelines from a raw company list to a trained model. Each step writes a table that the next one reads."""

import hashlib
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from outcomelens.errors import StepFailedError
from outcomelens.modeling.encoders import TextEncoder
from outcomelens.modeling.feature_sets import BASELINE, EMBEDDING, ENRICHED
from outcomelens.modeling.linear_model import LinearModel
from outcomelens.operators.joins import Lookup
from outcomelens.plans.encoding import encode_companies
from outcomelens.plans.enrichment import enrich_companies, merge_external_sources
from outcomelens.plans.preparation import prepare_companies
from outcomelens.plans.result import COMPANIES_TABLE, COMPANIES_CSV, JobResult
from outcomelens.plans.scoring import predict_unlabelled
from outcomelens.plans.training import fit_final_model, train_model
from outcomelens.schema import AS_OF_YEAR
from outcomelens.sources import files
from outcomelens.vocabulary import STATE_REGIONS, STATUS_LABELS


class _Step(NamedTuple):
    """A pipeline step: ``run`` takes the output directory; ``inputs`` and ``settings`` determine the fingerprint."""

    run: Callable[[str], JobResult]
    inputs: Sequence[str] = ()
    settings: Sequence[object] = ()


def run_enriched(
    spark: SparkSession,
    source: str,
    external_sources: str | Sequence[str],
    output: str,
    *,
    status_labels: Lookup = STATUS_LABELS,
    state_regions: Lookup = STATE_REGIONS,
    as_of_year: int = AS_OF_YEAR,
    min_category_rows: int = 1,
    resume: bool = False,
) -> JobResult:
    """Run ``prepare``, ``merge``, ``enrich`` and ``train``, each writing to a subdirectory named after the step."""
    options = {
        "status_labels": status_labels,
        "state_regions": state_regions,
        "as_of_year": as_of_year,
    }
    prepared_path, merged_path, enriched_path = (
        files.join(output, step, COMPANIES_TABLE)
        for step in ("prepare", "merge", "enrich")
    )
    external_paths = (
        [external_sources] if isinstance(external_sources, str) else external_sources
    )
    features = replace(ENRICHED, min_category_rows=min_category_rows)
    steps = {
        "prepare": _build_preparation_step(spark, source, **options),
        "merge": _Step(
            lambda step_dir: merge_external_sources(
                spark, external_paths, step_dir, as_of_year=as_of_year
            ),
            external_paths,
        ),
        "enrich": _Step(
            lambda step_dir: enrich_companies(
                spark, prepared_path, merged_path, step_dir
            )
        ),
        "train": _Step(
            lambda step_dir: train_model(spark, enriched_path, step_dir, features)
        ),
    }
    return _run_steps(spark, steps, output, resume)


def run_embedding(
    spark: SparkSession,
    source: str,
    encoder: TextEncoder,
    output: str,
    *,
    status_labels: Lookup = STATUS_LABELS,
    state_regions: Lookup = STATE_REGIONS,
    as_of_year: int = AS_OF_YEAR,
    min_category_rows: int = 1,
    baseline_metrics: str | None = None,
    resume: bool = False,
) -> JobResult:
    """Run ``prepare``, ``encode`` and ``train``, each writing to a subdirectory named after the step."""
    options = {
        "status_labels": status_labels,
        "state_regions": state_regions,
        "as_of_year": as_of_year,
    }
    prepared_path, encoded_path = (
        files.join(output, step, COMPANIES_TABLE) for step in ("prepare", "encode")
    )
    features = replace(
        EMBEDDING,
        vector_dimensions=encoder.dimensions,
        min_category_rows=min_category_rows,
    )
    steps = {
        "prepare": _build_preparation_step(spark, source, **options),
        "encode": _Step(
            lambda step_dir: encode_companies(spark, prepared_path, step_dir, encoder),
            [encoder.name],
            [encoder.dimensions],
        ),
        "train": _Step(
            lambda step_dir: train_model(
                spark,
                encoded_path,
                step_dir,
                features,
                baseline_metrics=baseline_metrics,
            )
        ),
    }
    return _run_steps(spark, steps, output, resume)


def run_prediction(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    status_labels: Lookup = STATUS_LABELS,
    state_regions: Lookup = STATE_REGIONS,
    as_of_year: int = AS_OF_YEAR,
    min_category_rows: int = 1,
    resume: bool = False,
) -> JobResult:
    """Run ``prepare`` (to CSV), ``train`` and ``predict``: fit on labelled companies and score the unlabelled ones."""
    options = {
        "status_labels": status_labels,
        "state_regions": state_regions,
        "as_of_year": as_of_year,
    }
    prepared_path = files.join(output, "prepare", COMPANIES_CSV)
    model_path = files.join(output, "train", "model")
    features = replace(BASELINE, min_category_rows=min_category_rows)
    steps = {
        "prepare": _build_preparation_step(spark, source, to_csv=True, **options),
        "train": _Step(
            lambda step_dir: fit_final_model(spark, prepared_path, step_dir, features),
            settings=[features],
        ),
        "predict": _Step(
            lambda step_dir: predict_unlabelled(
                spark, source, LinearModel.load(spark, model_path), step_dir, **options
            )
        ),
    }
    return _run_steps(spark, steps, output, resume)


def _build_preparation_step(
    spark: SparkSession, source: str, **options: object
) -> _Step:
    lookup_paths = [
        path
        for value in options.values()
        if isinstance(value, DataFrame)
        for path in sorted(value.inputFiles())
    ]
    settings = [
        sorted(value.items()) if isinstance(value, Mapping) else value
        for value in options.values()
    ]
    return _Step(
        lambda step_dir: prepare_companies(spark, source, step_dir, **options),
        [source, *lookup_paths],
        settings,
    )


def _run_steps(
    spark: SparkSession, steps: Mapping[str, _Step], output: str, resume: bool
) -> JobResult:
    """Run the steps in order, raising ``StepFailedError`` with the step name on the first failure.

    Steps are idempotent and overwrite their outputs, so a pipeline is always safe to rerun.
    ``progress.json`` records a fingerprint of the inputs and settings of each completed step. With ``resume``,
    the run starts at the first step whose fingerprint is missing or has changed. The last step is never skipped.
    """
    progress_path = files.join(output, "progress.json")
    saved_fingerprints = files.read_document(spark, progress_path) if resume else None
    saved_fingerprints = (
        saved_fingerprints if isinstance(saved_fingerprints, dict) else {}
    )
    fingerprints = {
        name: _compute_fingerprint(spark, step) for name, step in steps.items()
    }
    completed = {
        name: fingerprints[name]
        for name in takewhile(
            lambda name: saved_fingerprints.get(name) == fingerprints[name],
            list(steps)[:-1],
        )
    }
    files.write_document(spark, progress_path, completed)
    for name in list(steps)[len(completed) :]:
        try:
            result = steps[name].run(files.join(output, name))
        except Exception as error:
            raise StepFailedError(name, error) from error
        completed[name] = fingerprints[name]
        files.write_document(spark, progress_path, completed)
    return result


def _compute_fingerprint(spark: SparkSession, step: _Step) -> str:
    inputs = [
        (str(path), files.compute_fingerprint(spark, path)) for path in step.inputs
    ]
    return hashlib.sha256(repr((inputs, step.settings)).encode()).hexdigest()
