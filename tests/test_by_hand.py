"""Test queries against hand-computed results on small synthetic tables, including ties and boundary values."""

import math
from datetime import date, datetime

import pytest

from riskloom import schemas, settings
from tests.support import QUERIES, assert_rows, write_parquet

NAN, LOANS = float("nan"), "financial_services"
SUNDAY_NIGHT = datetime(2024, 3, 3, 23, 59, 59)
MONDAY = datetime(2024, 3, 4)
NEW_YEARS_EVE = datetime(2023, 12, 31, 23, 59, 59)
LEAP_DAY = datetime(2024, 2, 29)
HEADER = "TransactionId,CustomerId,Amount,TransactionStartTime"
EXPORT_LINES = [HEADER, "x,c,1,", "x,c,2,", "", "y,c", ",c,1,", "y,c,z,", "y,c,1,z"]


def linear(feature: str, center: float, weight: float | None) -> list[dict]:
    return [
        {
            "feature": feature,
            "fill": center,
            "center": center,
            "spread": 1.0,
            "weight": weight,
        }
    ]


STUMP = [
    {
        "feature": "recency",
        "threshold": 3.0,
        "left_child": 1,
        "right_child": 2,
        "samples": 8,
        "positives": 4,
    },
    {"samples": 4, "positives": 1},
    {"samples": 4, "positives": 3},
]
TABLES = {
    "wallet_txns": (
        schemas.TRANSACTIONS,
        "transaction_id customer_id product_category amount txn_value transaction_start_time fraud_result",
        [
            *[("t1", "ann", LOANS, -100.0, 100.0, NEW_YEARS_EVE, 0)] * 2,
            ("t2", "ann", LOANS, 40.0, 10.0, LEAP_DAY, 1),
            ("t3", "bo", LOANS, 0.0, 0.0, LEAP_DAY, 0),
            ("t4", "bo", "tv", 400.0, 1000.0, MONDAY, None),
            ("t5", "cy", "airtime", NAN, None, None, None),
        ],
    ),
    "customer_profiles": (
        schemas.PROFILES,
        "customer_id recency frequency monetary risk_label",
        [
            ("ann", 0, 1, 10, 0),
            ("bo", 2, 1, NAN, 0),
            ("di", 100, 3, 30, 1),
            ("ed", 3, 9, 9, None),
        ],
    ),
    "prediction_log": (
        schemas.PREDICTIONS,
        "prediction_id served_at customer_id model_name status_code latency_ms risk_probability",
        [
            *[(1, SUNDAY_NIGHT, "ann", "m", 200, 10, 0.5)] * 2,
            (2, SUNDAY_NIGHT, "bo", "m", 200, 30, 1.0),
            (3, SUNDAY_NIGHT, "bo", None, 503, None, None),
            (4, MONDAY, "ann", "m", 200, 5, 0.0),
        ],
    ),
    "outcome_feedback": (
        schemas.FEEDBACK,
        "feedback_id prediction_id reported_at outcome",
        [(1, 1, MONDAY, 0), (2, 1, MONDAY, 1), (3, 2, MONDAY, 0), (4, 4, MONDAY, -1)],
    ),
    "loan_requests": (
        schemas.LOAN_REQUESTS,
        " ".join(("request_id", "customer_id", *settings.LOAN_NUMERIC_FIELDS)),
        [(1, "ann", 3, *[1.0] * 7), (2, None, 3, *[1.0] * 7)],
    ),
    "txn_export_lines": (
        schemas.EXPORT_LINES,
        "file_name line_no line_text",
        [("a", line_no, text) for line_no, text in enumerate(EXPORT_LINES, 1)],
    ),
    "saved_models": (
        schemas.MODEL_VERSIONS,
        "model_id model_name model_version stage intercept terms centroids",
        [
            (
                1,
                "random_forest",
                1,
                "Production",
                None,
                linear("recency", 0.0, None),
                None,
            ),
            (
                2,
                "logistic_regression",
                1,
                "Staging",
                0.0,
                linear("frequency", 2.0, -math.log(3)),
                None,
            ),
            (
                3,
                "wide_risk",
                1,
                "Production",
                0.0,
                linear("total_transactions", 2.0, math.log(3)),
                None,
            ),
            (
                4,
                "segments",
                1,
                "Production",
                None,
                linear("recency", 0.0, None),
                [[0.0], [5.0]],
            ),
        ],
    ),
    "forest_trees": (schemas.FOREST_TREES, "tree_id model_id nodes", [(1, 1, STUMP)]),
}

# Query name -> (filter condition applied to the result, expected rows).
EXPECTED = {
    "customer_rfm": (
        "true",
        [("ann", 4, 3, -160.0), ("bo", 0, 2, 400.0), ("cy", None, 1, 0.0)],
    ),
    "customer_fraud_flag": ("true", [("ann", 1), ("bo", 0), ("cy", 0)]),
    "customer_loan_balances": (
        "true",
        [("ann", 1, 1, 100.0, 40.0, 60.0, NEW_YEARS_EVE)],
    ),
    "transaction_date_parts": (
        "customer_id <> 'bo'",
        [
            ("t1", "ann", 23, 31, 12, 2023),
            ("t2", "ann", 0, 29, 2, 2024),
            ("t5", "cy", None, None, None, None),
        ],
    ),
    "export_quality_report": ("true", [("a", 7, 1, 0, 1, 1, 1, 1, 2, 1)]),
    "inspect_transactions": (
        "column_no IN (9, 11, 13)",
        [
            (
                "product_category",
                9,
                "string",
                6,
                15,
                0,
                ["airtime", LOANS, "tv"],
                None,
                None,
            ),
            ("amount", 11, "double", 6, 15, 1, None, None, None),
            (
                "transaction_start_time",
                13,
                "timestamp",
                6,
                15,
                1,
                None,
                NEW_YEARS_EVE,
                MONDAY,
            ),
        ],
    ),
    "preview_transactions": (
        "list_name <> 'all' OR row_no IN (3, 5)",
        [
            ("all", 3, "t3", "bo", LOANS, 0.0, LEAP_DAY),
            ("all", 5, "t5", "cy", "airtime", None, None),
            ("loan", 1, "t1", "ann", LOANS, -100.0, NEW_YEARS_EVE),
            ("repayment", 1, "t2", "ann", LOANS, 40.0, LEAP_DAY),
        ],
    ),
    "top_category_values": (
        "column_name = 'product_category'",
        [
            ("product_category", rank, *top)
            for rank, top in enumerate([(LOANS, 4), ("airtime", 1), ("tv", 1)], 1)
        ],
    ),
    "fraud_class_shares": ("true", [(0, 3, 0.75, 1.0), (1, 1, 0.25, 1 / 3)]),
    "missing_value_report": (
        "missing_percent < 30",
        [
            *(
                ("wallet_txns", name, 1, 100 / 6)
                for name in ("amount", "txn_value", "transaction_start_time")
            ),
            *(
                ("customer_profiles", name, 1, 25.0)
                for name in ("monetary", "risk_label")
            ),
        ],
    ),
    "transaction_histograms": (
        "transactions > 0",
        [
            ("amount", 0, -100.0, -90.0, 2),
            ("amount", 10, 0.0, 10.0, 1),
            ("amount", 14, 40.0, 50.0, 1),
            ("amount", 49, 390.0, 400.0, 1),
            ("log_value", 0, 1.0, 1.04, 1),
            ("log_value", 25, 2.0, 2.04, 2),
            ("log_value", 49, 2.96, 3.0, 1),
        ],
    ),
    "customer_feature_histograms": (
        "feature = 'total_transactions' AND customers > 0",
        [
            ("total_transactions", *bucket, 1)
            for bucket in [(0, 1.0, 1.04), (25, 2.0, 2.04), (49, 2.96, 3.0)]
        ],
    ),
    "rfm_scatter_density": (
        "true",
        [
            *(
                ("recency_frequency", *cell, 1)
                for cell in [(0, 0, 0), (1, 0, 0), (49, 49, 1)]
            ),
            *(("frequency_monetary", *cell, 1) for cell in [(0, 0, 0), (49, 49, 1)]),
        ],
    ),
    "risk_label_profile": (
        "true",
        [(0, 2, 2 / 3, 1.0, 1.0, 1.0, 10.0), (1, 1, 1 / 3, 0.5, 100.0, 3.0, 30.0)],
    ),
    "feature_drift_report": (
        "feature = 'frequency'",
        [("frequency", 3, 3, 3, 2 / 3 * math.log(2))],
    ),
    "service_metrics_daily": (
        "served_on = '2024-03-03'",
        [
            (date(2024, 3, 3), "m", None, 2, 0, 0.0, 2 / 3, 20.0, 29.0),
            (date(2024, 3, 3), None, None, 1, 1, 1.0, 1 / 3, None, None),
        ],
    ),
    "feedback_accuracy": (
        "true",
        [
            (date(2024, 2, 26), "m", None, 2, 0, 1, 0, 1, 0, 0.0),
            (date(2024, 3, 4), "m", None, 1, 0, 0, 0, 0, 1, None),
        ],
    ),
    "credit_score_bands": (
        "true",
        [
            (300, 1, 1, 300.0, 1.0, 1, 0.0),
            (550, 1, 0, 575.0, 0.5, 1, 1.0),
            (800, 1, 0, 850.0, 0.0, 0, None),
        ],
    ),
    "risk_migration_matrix": (
        "true",
        [
            ("Low Risk", "High Risk", 1, 0.5),
            ("Low Risk", "Low Risk", 1, 0.0),
            ("Absent", "Low Risk", 1, None),
            ("High Risk", "Absent", 1, None),
            ("Low Risk", "Absent", 1, None),
        ],
    ),
    "champion_challenger": (
        "true",
        [
            ("random_forest", 1, 3, 1, 0, 0, 0.0),
            ("logistic_regression", 1, 3, 1, 1, 1, 1.25 / 3),
        ],
    ),
    "explain_loan_decisions": (
        "true",
        [(1, 0.75, 437, "log_odds", math.log(3), 0.0, math.log(3))],
    ),
    "validate_proxy_labels": (
        "true",
        [(0, 0, 2, 1, 0, 0.0, 0.0, 0.0), (1, 1, 1, 1, 1, 1.0, 2.0, 1.0)],
    ),
}


@pytest.fixture(scope="module")
def data(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("by_hand")
    for name, (schema, columns, rows) in TABLES.items():
        records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
        write_parquet(data_dir / f"{name}.parquet", records, schema)
    return str(data_dir)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, data, name):
    condition, expected_rows = EXPECTED[name]
    assert_rows(QUERIES[name](spark, data).filter(condition), expected_rows)


def test_kernel_density_at_minimum_value(spark, data):
    bandwidth = math.sqrt(2 / 3) * 4**-0.2
    bin_width = 0.04
    kernel_sum = sum(
        math.exp(-((distance / bandwidth) ** 2) / 2) for distance in (0, 1, 1, 2)
    )
    expected_height = bin_width * kernel_sum / (bandwidth * math.sqrt(2 * math.pi))
    first_point_df = QUERIES["density_curves"](spark, data).filter(
        "series = 'log_value' AND point_no = 0"
    )
    assert_rows(first_point_df, [("log_value", 0, 1.0, expected_height)])
