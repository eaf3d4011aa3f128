"""Streaming output matches the batch SQL results regardless of micro-batch boundaries, arrival order and restarts."""

import shutil
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from outcomelens import cli
from outcomelens.plans.enrichment import read_external_companies
from outcomelens.plans.preparation import prepare_companies
from outcomelens.queries import streams_sql
from outcomelens.queries.requests import score_requests_embedding
from outcomelens.queries.shared_sql import RAW_CTE, REQUESTS_CTE
from outcomelens.schema import TARGET
from outcomelens.sources import versioned
from outcomelens.sources.inputs import read_companies
from outcomelens.sources.versioned import VersionedTable
from outcomelens.streaming import holdouts, raw_feed, requests
from outcomelens.streaming.runner import FileStreamSource
from tests.support import assert_same_rows, collect_by_key, connect_duckdb


@pytest.fixture
def run_roughly(rough, tmp_path, monkeypatch):
    """Stream a table to a job as three shuffled files, with a restart and a crash right after a write.

    For tables that allow duplicates, the last file also repeats rows from the first.
    """
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    write_table = versioned.write_table

    def write_and_crash(*args):
        write_table(*args)
        raise InterruptedError("crashed after writing")

    def run(
        table_name: str, job: Callable[[FileStreamSource], VersionedTable]
    ) -> VersionedTable:
        rows = pq.read_table(rough.path(table_name))
        first, second, third = (
            rows.take(indices)
            for indices in np.array_split(
                np.random.default_rng(4).permutation(len(rows)), 3
            )
        )
        if table_name != "raw_companies":
            third = pa.concat_tables([third, first.slice(0, 50), first.take([0] * 500)])
        source = FileStreamSource(str(input_dir), files_per_batch=1)

        pq.write_table(first, input_dir / "1.parquet")
        job(source)
        pq.write_table(second, input_dir / "2.parquet")
        with monkeypatch.context() as patched, pytest.raises(
            StreamingQueryException, match="crashed after writing"
        ):
            patched.setattr(versioned, "write_table", write_and_crash)
            job(source)
        pq.write_table(third, input_dir / "3.parquet")
        return job(source)

    return run


@pytest.fixture
def assert_holds(rough):
    def assert_matches_sql(table: VersionedTable, sql: str) -> None:
        expected = connect_duckdb(rough.location).sql(sql).to_arrow_table()
        assert_same_rows(
            table.read().select(*expected.column_names).toArrow(), expected
        )

    return assert_matches_sql


def test_each_request_is_scored_or_quarantined_once(
    spark, rough, output, run_roughly, assert_holds
):
    table = run_roughly(
        "score_requests",
        lambda source: requests.score_arrivals(spark, source, rough.model(), output),
    )
    assert_holds(table, streams_sql.SCORED_REQUESTS)
    rejected = f"WITH {REQUESTS_CTE} SELECT request_id, payload AS rejected_payload FROM payloads WHERE NOT is_valid"
    assert_holds(VersionedTable(spark, f"{output}/quarantine"), rejected)


def test_streaming_embedding_scores_match_batch(spark, tiny, output):
    inputs = [tiny.path("score_requests"), tiny.path("model_terms")]
    cli.main(
        [
            "stream-scores",
            *inputs,
            output,
            "--mode",
            "embedding",
            "--encoder",
            tiny.path("token_vectors"),
        ]
    )
    streamed_df = VersionedTable(spark, f"{output}/predictions").read()
    batch_df = score_requests_embedding(spark, tiny.location)
    assert collect_by_key(
        streamed_df, "request_id", "failure_probability"
    ) == collect_by_key(batch_df, "request_id", "failure_probability")


def test_late_requests_update_daily_band_counts(
    spark, rough, output, run_roughly, assert_holds
):
    table = run_roughly(
        "score_requests",
        lambda source: requests.count_daily_bands(spark, source, rough.model(), output),
    )
    assert_holds(table, streams_sql.DAILY_BANDS)


def test_watch_list_uses_event_time_not_arrival_order(
    spark, rough, output, run_roughly, assert_holds
):
    table = run_roughly(
        "score_requests",
        lambda source: requests.watch_companies(spark, source, rough.model(), output),
    )
    assert_holds(table, streams_sql.WATCH_LIST)


def test_each_request_is_enriched_once(spark, rough, output, run_roughly, assert_holds):
    external_df = read_external_companies(spark, rough.path("external_companies"))
    table = run_roughly(
        "score_requests",
        lambda source: requests.enrich_arrivals(spark, source, external_df, output),
    )
    assert_holds(table, streams_sql.ENRICHED_REQUESTS)


def test_deduplication_keeps_earliest_raw_row_when_it_arrives_late(
    spark, output, run_roughly, assert_holds
):
    table = run_roughly(
        "raw_companies", lambda source: raw_feed.prepare_arrivals(spark, source, output)
    )
    assert_holds(table, streams_sql.CURRENT_COMPANIES)
    assert "status" not in table.read().columns
    assert_holds(
        VersionedTable(spark, f"{output}/unlabelled"),
        f"WITH {RAW_CTE} SELECT row_id, status FROM raw WHERE {TARGET} IS NULL",
    )
    assert len(list(Path(table.location).glob("*-changes"))) == 2
    assert_same_rows(
        read_companies(spark, table.location, [TARGET]).toArrow(),
        table.read().toArrow(),
    )


def test_streamed_table_matches_batch_before_and_after_stage_leaks_target(
    spark, tiny, output, tmp_path
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    rows = pq.read_table(tiny.path("raw_companies"))
    # Synthetic row whose stage leaks the target; deduplication keeps an earlier row with the same name instead.
    leaky_row = rows.slice(0, 1).to_pylist()[0] | {
        "row_id": 10**9,
        "status": "closed",
        "funding_round_code": "IPO",
    }
    for file_id, file_rows in (
        ("1", rows),
        ("2", pa.Table.from_pylist([leaky_row], rows.schema)),
    ):
        pq.write_table(file_rows, input_dir / f"{file_id}.parquet")
        streamed_df = raw_feed.prepare_arrivals(
            spark, FileStreamSource(str(input_dir)), output
        ).read()
        batch_df = prepare_companies(
            spark, str(input_dir), str(tmp_path / f"batch-{file_id}")
        ).table
        assert_same_rows(
            streamed_df.select(*batch_df.columns).toArrow(), batch_df.toArrow()
        )
        assert streamed_df.filter("stage IS NOT NULL").isEmpty() == (file_id == "2")


def test_feed_health_counts_rows_by_event_date(
    spark, output, run_roughly, assert_holds
):
    assert_holds(
        run_roughly(
            "raw_companies", lambda source: raw_feed.monitor_feed(spark, source, output)
        ),
        streams_sql.FEED_HEALTH,
    )


def test_polling_job_ingests_files_until_stopped(
    spark, rough, output, tmp_path, assert_holds
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    table = VersionedTable(spark, f"{output}/feed_health")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            raw_feed.monitor_feed,
            spark,
            FileStreamSource(str(input_dir), poll_interval="1 second"),
            output,
        )
        shutil.copyfile(rough.path("raw_companies"), tmp_path / "upload").rename(
            input_dir / "1.parquet"
        )
        deadline = time.monotonic() + 120
        while (
            not table.next_version()
            and not future.done()
            and time.monotonic() < deadline
        ):
            time.sleep(0.5)
        still_running = not future.done()
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()
    assert still_running
    assert_holds(future.result(), streams_sql.FEED_HEALTH)


def test_running_metrics_ignore_late_duplicates(
    spark, output, run_roughly, assert_holds
):
    table = run_roughly(
        "test_predictions", lambda source: holdouts.track_metrics(spark, source, output)
    )
    assert_holds(table, streams_sql.RUNNING_METRICS)
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
