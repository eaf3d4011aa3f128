"""Tests for the built-in queries and the pipeline, on input tables with added edge-case rows and on empty tables."""

import zlib
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from outcomelens.llm import queries, queries_sql, recipe
from outcomelens.llm.decontamination import with_benchmark_spans
from outcomelens.llm.licenses import with_licenses
from outcomelens.llm.quality_classifier import (
    fit_quality_model,
    with_quality_score,
    with_statistics,
)
from outcomelens.llm.quality_rules import with_quality_verdict
from outcomelens.llm.secret_scan import with_secrets
from outcomelens.llm.toxicity import fit_toxicity_model, with_toxicity_score
from outcomelens.sources.scratch import materialize
from outcomelens.sources.tables import create_small_dataframe
from tests.brute_force import compute_pairwise_auc
from tests.llm import brute_force
from tests.llm.made_up import (
    DOCUMENTS_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    replace_random_words,
    junk,
    generate_text,
)
from tests.support import assert_same_rows, get_data_folder, connect_duckdb

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = "row key path draw kept spans score stays epoch slot size n_words matches secrets _salt _piece a.b".split()


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS))


def read_input_table(name: str, scale: str = "sf0.001") -> pa.Table:
    return pq.read_table(f"{get_data_folder(scale)}/{name}.parquet")


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> Path:
    data_dir = tmp_path_factory.mktemp("corpus")
    edge_case_rows = [
        {"doc_id": -1 - n, "text": text}
        for n, text in enumerate(EDGE_CASE_TEXTS + ["cc by MIT license, CC-BY"])
    ]
    for name in ("documents", "labels", "benchmark"):
        table = read_input_table(name)
        edge_case_table = pa.Table.from_pylist(
            edge_case_rows if name == "documents" else [], table.schema
        )
        pq.write_table(
            pa.concat_tables([table, edge_case_table]), data_dir / f"{name}.parquet"
        )
    return data_dir


@pytest.fixture(scope="module")
def empty_folder(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("no_corpus")
    for name in ("documents", "labels", "benchmark"):
        pq.write_table(read_input_table(name)[:0], data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.similarity_components, queries_sql.SIMILARITY_COMPONENTS),
        (queries.benchmark_overlap, queries_sql.BENCHMARK_OVERLAP),
    ],
    ids=["similarity_components", "benchmark_overlap"],
)
def test_query_matches_reference_sql(spark, query, statement):
    data_dir = get_data_folder("sf0.01")
    assert_same_rows(
        query(spark, data_dir).toArrow(),
        connect_duckdb(data_dir).sql(statement).to_arrow_table(),
    )


def test_digest_columns_match_brute_force(spark, folder):
    def collect_results(query, n_columns: int) -> dict:
        return {
            row[0]: row[1 : 1 + n_columns]
            for row in query(spark, str(folder)).collect()
        }

    texts = {
        row["doc_id"]: row["text"]
        for row in pq.read_table(folder / "documents.parquet").to_pylist()
    }
    assert collect_results(queries.quality_verdicts, 6) == {
        n: brute_force.compute_text_metrics(text) for n, text in texts.items()
    }
    assert collect_results(queries.license_findings, 5) == {
        n: brute_force.find_license_mentions(text) for n, text in texts.items()
    }

    encoded = {n: (text or "").encode() for n, text in texts.items()}
    assert collect_results(queries.shard_assignment, 3) == {
        n: (len(b) + 1, zlib.crc32(b), "bytes") for n, b in encoded.items()
    }

    overlaps = brute_force.find_benchmark_overlaps(
        texts, zip(*read_input_table("benchmark").to_pydict().values())
    )
    assert collect_results(queries.benchmark_overlap, 5) == {
        n: (
            n_words,
            len(set().union(*items.values())),
            len(items),
            brute_force.sha256(sorted(items)),
            bool(items),
        )
        for n, (n_words, items) in overlaps.items()
    }

    actual = collect_results(queries.secret_findings, 4)
    for n, text in texts.items():
        spans = brute_force.find_secrets_by_pattern(text)
        kind_counts = Counter(kind for kind, _, _ in spans)
        digest = brute_force.sha256("%s:%d:%d" % span for span in spans)
        assert actual[n] == (
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
            digest,
        )


@pytest.mark.parametrize(
    ("query", "label", "modulus", "remainder", "least_auc"),
    [
        (queries.quality_scores, "quality", 4, 2, 0.98),
        (queries.toxicity_scores, "toxic", 3, 1, 0.85),
    ],
)
def test_classifiers_meet_min_auc_on_held_out_documents(
    spark, query, label, modulus, remainder, least_auc
):
    scores = query(spark, get_data_folder("sf0.01")).toPandas()
    assert list(scores.held_out) == [
        zlib.crc32(str(n).encode()) % modulus == remainder for n in scores.doc_id
    ]
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= 0.7)).all()
    )
    held_out = scores[scores.held_out].merge(
        read_input_table("labels", "sf0.01").to_pandas()
    )
    assert compute_pairwise_auc(held_out[label], held_out.score) >= least_auc


@pytest.mark.parametrize(
    "query",
    [
        queries.quality_scores,
        queries.toxicity_scores,
        queries.license_findings,
        queries.secret_findings,
        corpus_pipeline.run,
    ],
    ids=lambda query: query.__name__,
)
def test_empty_input_returns_empty_result(spark, empty_folder, query):
    assert query(spark, empty_folder).collect() == []


def test_row_wise_operators_preserve_duplicates_and_overwrite_only_output_columns(
    spark,
):
    rows = [(1, "mit license", None, None)] * 2 + [(None, None, None, None)]
    docs_df = with_conflicting_columns(
        create_small_dataframe(spark, rows, DOCUMENTS_SCHEMA).coalesce(1)
    )
    labels_df = docs_df.selectExpr("doc_id", "1 AS label")
    features_df = with_statistics(docs_df)
    for result_df, overwritten_columns in [
        (
            with_quality_score(features_df, fit_quality_model(features_df, labels_df)),
            {"score"},
        ),
        (
            with_toxicity_score(docs_df, fit_toxicity_model(docs_df, labels_df)),
            {"score"},
        ),
        (with_quality_verdict(docs_df, []), {"kept", "n_words"}),
        (
            with_benchmark_spans(docs_df, docs_df.selectExpr("doc_id AS item_id", "*")),
            {"spans", "n_words"},
        ),
        (with_licenses(docs_df), {"matches", "n_words", "score"}),
        (with_secrets(docs_df), {"secrets"}),
    ]:
        first, second, third = result_df.collect()
        assert (
            first == second
            and third.doc_id is None
            and len(set(result_df.columns)) == len(result_df.columns)
        )
        assert {
            name for name in CONFLICTING_COLUMNS if first[name] != "mine"
        } == overwritten_columns


def test_each_stage_filters_expected_rows_and_preserves_columns(spark, tmp_path):
    item_text = generate_text(777, 30)
    pq.write_table(
        pa.table({"item_id": [1], "text": [item_text]}), tmp_path / "benchmark.parquet"
    )
    clean = [
        (n, generate_text(n), "en", "src0" if n % 4 else "src1") for n in range(1, 81)
    ]
    clean += [
        (None, generate_text(90), None, None),
        (91, LONG_TEXT[:40_000], "en", None),
    ]
    low_quality = [
        (100 + n, text, "en", "src0")
        for n, text in enumerate([None, "", junk(0), junk(2)])
    ]
    duplicates = [
        (200, generate_text(1), "en", "src0"),
        (201, replace_random_words(generate_text(2), 1, 1), None, "src2"),
        clean[5],
    ]
    contaminated = [(300, f"{generate_text(300)} {item_text}", "en", "src0")]

    docs_df = with_conflicting_columns(
        create_small_dataframe(
            spark, clean + low_quality + duplicates + contaminated, DOCUMENTS_SCHEMA
        ).coalesce(2)
    )
    columns, stage_outputs = docs_df.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        rows = docs_df.collect()
        assert docs_df.columns == columns and {row[4:] for row in rows} == {
            ("mine",) * len(CONFLICTING_COLUMNS)
        }
        stage_outputs.append(Counter(row[:4] for row in rows))
    assert stage_outputs[:3] == [
        Counter(clean + duplicates + contaminated),
        Counter(clean + contaminated),
        Counter(clean),
    ]
    assert (
        Counter(row for row in clean if row[3] == "src1")
        < stage_outputs[3]
        < stage_outputs[2]
    )

    sharded_rows = corpus_pipeline.STAGES[-1][1](
        spark, docs_df, str(tmp_path)
    ).collect()
    assert Counter(row[:4] for row in sharded_rows) == stage_outputs[3]
    assert len({(row.shard, row.slot) for row in sharded_rows}) == len(sharded_rows)
    assert {row.shard for row in sharded_rows} <= set(range(recipe.SHARDS))
