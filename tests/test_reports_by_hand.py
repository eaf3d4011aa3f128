"""Check the built-in reports against hand-computed results on a small synthetic dataset.

The rows cover ties, nulls and empty groups.
"""

import math
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from outcomelens.queries import (
    enrichment,
    evaluation,
    explanation,
    health,
    preparation,
    requests,
    scoring,
    training,
)
from outcomelens.schema import BASELINE_NUMERIC_COLUMNS, RAW_NUMERIC_COLUMNS, TARGET
from tests.support import assert_same_rows, get_data_folder

JANUARY_2 = datetime(2026, 1, 2)
JANUARY_9 = datetime(2026, 1, 9)
FEBRUARY_1 = datetime(2026, 2, 1)
TABLES = {
    "raw_companies": (
        "row_id company_name category_code status funding_total_usd",
        (1, "Acme", "games", "paused", "1,000"),
        (2, " Acme", "web", " Closed", " 5e2 "),
        (3, "Acme", "games", "live", "nan"),
        (4, None, " ", "live", " "),
        (5, "\t", "web", None, "-.5"),
        (6, "acme", "web", "live", None),
    ),
    "status_labels": ("status_word failure_label", ("closed", 1), ("live", 0)),
    "state_regions": ("state_code region", ("ca", "west")),
    "export_lines": (
        "file_id line_no line_text",
        (1, 0, 'Company Name," Name ",,NAME,Market,Status'),
        (1, 1, "a,b"),
        (1, 2, " "),
        (1, 3, "1,2,3,4,5,6,7"),
        (2, 0, 'broken"header'),
    ),
    "external_companies": (
        "record_id source_name company_name",
        (1, "a", "ACME!"),
        (2, "a", "acme"),
        (3, "a", None),
    ),
    "startup_profiles": (
        f"profile_id startup_name sector stage milestones funding_total_usd {TARGET}",
        (1, "Acme", "web", "seed", 0.0, 100.0, 1.0),
        (2, "Acme", "Web", "seed", 4.0, 100.0, 0.0),
        (3, None, None, None, math.nan, math.inf, 0.0),
        (4, None, "web", "seed", 4.0, -5.0, math.nan),
        (5, "acme", "web", "seed", 4.0, None, 2.0),
    ),
    "profile_vectors": ("profile_id embedding", (1, [1.0]), (2, [1.0])),
    "model_terms": (
        "model_mode term_no feature kind source_column category fill_value center spread weight",
        ("baseline", 0, "intercept", "intercept", None, None, 1.0, 0.0, 1.0, 0.0),
        (
            "baseline",
            1,
            "num__milestones",
            "num",
            "milestones",
            None,
            2.0,
            2.0,
            2.0,
            -1.0,
        ),
        ("baseline", 2, "cat__sector_web", "cat", "sector", "web", 0.0, 0.0, 1.0, 1.0),
        ("embedding", 0, "emb__emb_0", "emb", "emb_0", None, 0.0, 0.0, 0.0, 1.0),
        (
            "embedding",
            1,
            "num__team_size",
            "num",
            "team_size",
            None,
            0.0,
            0.0,
            1.0,
            1.0,
        ),
    ),
    "score_requests": (
        "request_id requested_at payload",
        (
            1,
            JANUARY_9,
            '{"sector": " WEB", "description": " a ", "recent_update": "b\\n"}',
        ),
        (
            1,
            JANUARY_9,
            '{"sector": " WEB", "description": " a ", "recent_update": "b\\n"}',
        ),
        (
            2,
            JANUARY_2,
            '{"sector": " WEB", "stage": "", "milestones": "4", "has_vc": true}',
        ),
        (3, FEBRUARY_1, '{"sector": 5, "milestones": 2}'),
        (4, JANUARY_2, "[]"),
    ),
    "test_predictions": (
        "run_name model_mode profile_id true_label failure_probability",
        ("r", "baseline", 1, 1, 0.5),
        ("r", "baseline", 4, 0, 0.5),
        ("r", "baseline", 4, 0, 0.5),
        ("r", "baseline", 9, 1, 0.7),
        ("r", "baseline", 3, 0, math.nan),
        ("r", "enriched", 1, 0, 0.4),
        ("r", "enriched", 4, 0, 0.7),
        ("r", "enriched", 3, 0, 0.0),
        ("s", "enriched", 1, None, 0.9),
    ),
}
# The baseline log-odds of the five profiles are 2, -1, 0, 0 and 0; their mean is 0.2.
P2, P1, P_MINUS_1 = (1 / (1 + math.exp(-log_odds)) for log_odds in (2, 1, -1))
REQUIRED_COLUMNS = [
    *BASELINE_NUMERIC_COLUMNS,
    "sector",
    "stage",
    "region",
    "business_model",
    TARGET,
]


def make_serving_features(**overrides: float) -> list[float]:
    return [float(overrides.get(name, 0)) for name in BASELINE_NUMERIC_COLUMNS]


EXPECTED = {
    preparation.derive_failure_label: [
        (1, "paused", None, "unmapped"),
        (2, "closed", 1, "labelled"),
        *((row_id, "live", 0, "labelled") for row_id in (3, 4, 6)),
        (5, "", None, "blank"),
    ],
    preparation.top_raw_status_values: [
        (1, "live", 3, 0),
        (2, None, 1, None),
        (3, " Closed", 1, 1),
        (4, "paused", 1, None),
    ],
    preparation.label_funnel_counts: [
        ("raw", 6, 1, 3, 2, 1 / 4),
        ("labelled", 4, 1, 3, 0, 1 / 4),
        ("deduplicated", 3, 1, 2, 0, 1 / 3),
    ],
    preparation.numeric_coercion_report: [
        (
            (name, 2, 2, 2, -0.5, 500, "1,000")
            if name == "funding_total_usd"
            else (name, 6, 0, 0, None, None, None)
        )
        for name in RAW_NUMERIC_COLUMNS
    ],
    preparation.keep_first_company_rows: [
        ("Acme", 1, "paused", "1,000", 2, 3),
        ("unknown", 4, "live", " ", 1, 1),
        ("acme", 6, "live", None, 0, 1),
    ],
    preparation.csv_header_mapping: [
        (1, 1, "Company Name", "company_name", False, None),
        (1, 2, " Name ", "name", False, "startup_name"),
        (1, 3, "", "", False, None),
        (1, 4, "NAME", "name", True, None),
        (1, 5, "Market", "market", False, "sector"),
        (1, 6, "Status", "status", False, "status"),
    ],
    preparation.csv_required_columns_check: [
        (1, [name for name in REQUIRED_COLUMNS if name != "sector"], False, 1),
        (2, REQUIRED_COLUMNS, False, 0),
    ],
    preparation.failure_rate_by_sector: [("web", 2, 1, 0.5), ("unknown", 1, 0, 0)],
    health.duplicate_profile_names: [
        (1, "Acme", 2, 1, 1, True),
        (3, None, 2, 0, 1, False),
    ],
    health.failure_rate_by_category: [
        ("sector", "web", 3, 1, 1, 1, 3),
        ("sector", "Web", 1, 1, 0, 0, 0),
        ("sector", None, 1, 1, 0, 0, 0),
        ("stage", "seed", 4, 2, 1, 0.5, 1.5),
        ("stage", None, 1, 1, 0, 0, 0),
        ("region", None, 5, 3, 1, 1 / 3, 1),
        ("business_model", None, 5, 3, 1, 1 / 3, 1),
    ],
    enrichment.external_match_coverage: [
        ("web", 1, 1, 1, 1, None),
        ("Web", 1, 1, 1, 0, None),
        (None, 1, 0, 0, None, 0),
    ],
    training.fit_category_encoding: [
        ("sector", "Web", "cat__sector_Web", 0, 1, True, 2),
        ("sector", "web", "cat__sector_web", 1, 1, False, 1),
        ("stage", "seed", "cat__stage_seed", 2, 2, True, 3),
    ],
    training.build_training_matrix: [
        (1, 1, 1.5, [0, -math.sqrt(1.5)], ["cat__sector_web", "cat__stage_seed"]),
        (2, 0, 0.75, [0, math.sqrt(1.5)], ["cat__sector_Web", "cat__stage_seed"]),
        (3, 0, 0.75, [0, 0], ["cat__sector_Web", "cat__stage_seed"]),
    ],
    evaluation.holdout_confusion_matrix: [
        *(
            ("r", "baseline", *cell)
            for cell in [(0, 0, 1, 1), (0, 1, 0, 0), (1, 0, 1, 0.5), (1, 1, 1, 0.5)]
        ),
        *(
            ("r", "enriched", *cell)
            for cell in [
                (0, 0, 2, 2 / 3),
                (0, 1, 1, 1 / 3),
                (1, 0, 0, None),
                (1, 1, 0, None),
            ]
        ),
    ],
    evaluation.risk_band_outcomes: [
        ("r", "baseline", "low", 0, 0, None, None, 0),
        ("r", "baseline", "medium", 2, 1, 0.5, 0.5, 0.5),
        ("r", "baseline", "high", 1, 1, 1, 0.7, 0.5),
        *(
            ("r", "enriched", band, 1, 0, 0, p, None)
            for band, p in [("low", 0), ("medium", 0.4), ("high", 0.7)]
        ),
    ],
    evaluation.holdout_metrics_by_sector: [
        ("r", "baseline", "web", 2, 1, 0.5, 0, 0, 0, 0.5),
        ("r", "baseline", "unknown", 1, 1, 1, 1, 1, 1, None),
        ("r", "enriched", "web", 2, 0, 0.5, 0, 0, 0, None),
        ("r", "enriched", "unknown", 1, 0, 1, 0, 0, 0, None),
    ],
    evaluation.model_disagreement: [("r", "enriched", 2, 0, 1, 1, 0, 1, 0.15)],
    evaluation.evaluate_saved_models: [
        ("baseline", 2, 0, 0, 1, 1, 1, 1, 1, 1),
        ("embedding", 1, 1, 0, 1, 2 / 3, 0.5, 1, 2 / 3, 0.75),
    ],
    scoring.risk_rule_outcomes: [
        ("no_funding", 1, 0),
        ("low_funding", 2, 0.5),
        ("no_milestones", 2, 0.5),
        ("fast_sector_idle", 1, 1),
        *((code, 3, 1 / 3) for code in ("no_rounds", "few_relationships", "no_vc")),
        *(
            (code, 0, None)
            for code in (
                "slow_milestones",
                "few_participants",
                "late_first_funding",
                "old_stalled",
            )
        ),
        *((code, 0, None) for code in ("early_thin", "stage_ahead", "biotech_thin")),
    ],
    scoring.due_diligence_shortlist: [
        ("web", 1, 4, None, 0.5, "cat__sector_web"),
        ("web", 2, 5, "acme", 0.5, "cat__sector_web"),
        ("Web", 1, 2, "Acme", P_MINUS_1, "num__milestones"),
        ("unknown", 1, 3, None, 0.5, "num__milestones"),
    ],
    scoring.portfolio_risk_summary: [
        *(
            ("web", stage, 3, 1, 2, 0, (P2 + 1) / 3, 100, 100 * P2)
            for stage in ("seed", None)
        ),
        *(
            ("Web", stage, 1, 0, 0, 1, P_MINUS_1, 100, 100 * P_MINUS_1)
            for stage in ("seed", None)
        ),
        *(("unknown", stage, 1, 0, 1, 0, 0.5, 0, 0) for stage in ("unknown", None)),
        (
            None,
            None,
            5,
            1,
            3,
            1,
            (P2 + P_MINUS_1 + 1.5) / 5,
            200,
            100 * (P2 + P_MINUS_1),
        ),
    ],
    requests.normalize_score_requests: [
        (1, True, *make_serving_features(), " WEB", "", "", "", "a   b"),
        (
            2,
            True,
            *make_serving_features(milestones=4, has_vc=1),
            " WEB",
            "",
            "",
            "",
            "",
        ),
        (3, True, *make_serving_features(milestones=2), "", "", "", "", ""),
        (4, False, *[None] * 20),
    ],
    requests.train_serve_skew: [
        (1, ["milestones"], P1, 0.5, "high", "medium", True),
        (3, ["sector"], 0.5, 0.5, "medium", "medium", False),
    ],
    requests.unseen_request_categories: [
        ("sector", " WEB", 2, JANUARY_2, "web"),
        ("stage", "", 1, JANUARY_2, None),
    ],
    explanation.importance_by_source_column: [
        ("baseline", "milestones", 1, 0.72, 1),
        ("baseline", "sector", 1, 0.48, 2),
        ("embedding", "text_vector", 1, 0.48, 1),
        ("embedding", "team_size", 1, 0, 2),
    ],
    explanation.explain_score_requests: [
        (1, 0.2, 1, ["num__milestones"], ["cat__sector_web"]),
        (2, 0.2, -1, [], ["num__milestones", "cat__sector_web"]),
        (3, 0.2, 0, ["num__milestones"], ["cat__sector_web"]),
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    """Write TABLES to Parquet, filling unspecified columns with nulls, and return the directory."""
    data_dir = tmp_path_factory.mktemp("by_hand")
    for name, (header, *rows) in TABLES.items():
        source_schema = pq.read_schema(f"{get_data_folder('sf0.001')}/{name}.parquet")
        schema = pa.schema([field.with_nullable(True) for field in source_schema])
        table = pa.Table.from_pylist(
            [dict(zip(header.split(), row, strict=True)) for row in rows], schema
        )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_report_matches_hand_computed_rows(spark, folder, query):
    actual = query(spark, folder).toArrow()
    expected_rows = [
        dict(zip(actual.column_names, row, strict=True)) for row in EXPECTED[query]
    ]
    assert_same_rows(actual, pa.Table.from_pylist(expected_rows, actual.schema))


def test_drift_comparison_excludes_missing_values(spark, folder):
    drift = {
        row[:2]: row[2:]
        for row in requests.request_feature_drift(spark, folder).collect()
    }
    january = date(2026, 1, 1)
    february = date(2026, 2, 1)
    assert len(drift) == 2 * 19
    assert drift[january, "milestones"] == (2, 1, 0.5, 0.5)
    assert drift[february, "milestones"] == (2, 1, 0, 0.5)
    assert drift[january, "sector"] == (2, 2, 0, 1)
    assert drift[february, "sector"] == (2, 0, 1, None)
    assert drift[january, "has_vc"] == (0, 1, 0.5, None)
