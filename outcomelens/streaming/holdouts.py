"""Streaming evaluation of holdout predictions."""

from pyspark.sql import SparkSession

from outcomelens.operators.evaluation import (
    IS_VALID_PREDICTION,
    PREDICTION_KEY,
    compute_confusion_counts,
    with_classification_scores,
)
from outcomelens.schema import HOLDOUT_PREDICTIONS_SCHEMA
from outcomelens.sources import files
from outcomelens.sources.versioned import VersionedTable
from outcomelens.streaming.runner import FileStreamSource, Sink, deduplicate_stream


def track_metrics(
    spark: SparkSession, arrivals: FileStreamSource, output: str
) -> VersionedTable:
    """Maintain the ``metrics`` table of confusion counts and classification scores per run and model."""
    table = VersionedTable(spark, files.join(output, "metrics"))
    predictions = deduplicate_stream(
        arrivals.read(spark, HOLDOUT_PREDICTIONS_SCHEMA).filter(IS_VALID_PREDICTION),
        PREDICTION_KEY,
    )
    metrics = with_classification_scores(
        compute_confusion_counts(predictions, last_scored_at="max(scored_at)")
    )
    output_df = metrics.selectExpr("* EXCEPT (last_scored_at)", "last_scored_at")
    arrivals.run(output, metrics=Sink.summary(output_df, table))
    return table
