"""Tests for training on outcomes, risk driver ranking and CSV publishing against reference computations."""

import csv
from datetime import datetime, timedelta

import numpy as np
import pytest

from riskloom import schemas, settings
from riskloom.jobs import customers as customer_jobs
from riskloom.jobs import evaluation, scoring
from riskloom.operators import customers
from riskloom.operators.scoring import rank_risk_drivers
from riskloom.plans.monitoring_sql import PREDICTIONS_WITH_OUTCOMES
from riskloom.plans.shared_sql import TXNS
from riskloom.sources.data_folder import get_table_path
from riskloom.sources.registry import Registry
from riskloom.sources.saved_models import load_model
from riskloom.sources.tables import Table
from tests.support import (
    QUERIES,
    assert_matches_sql,
    assert_rows,
    create_df,
    compute_pairwise_auc,
    write_parquet,
)
from tests.test_training import RFM_FEATURES, compute_expected_probabilities

# Synthetic IDs that exercise CSV quoting, escaping and encoding.
EDGE_CASE_IDS = [
    "",
    " pad ",
    "a,b",
    'say "hi"',
    '"',
    '""',
    "a\nb",
    "cr\rlf\r\n",
    "\r",
    "back\\",
    "#1",
    "NULL",
    "é余",
]


def test_point_in_time_rfm_uses_only_strictly_earlier_transactions(spark, either_size):
    start = datetime(2024, 1, 1)
    day = timedelta(days=1)
    rows = [("ann", start + i * day, 1.0) for i in range(50)] + [
        ("ann", None, 9.0),
        (None, start, 9.0),
    ]
    ledger_df = create_df(
        spark,
        rows,
        "customer_id string, transaction_start_time timestamp_ntz, amount double",
    )
    cutoffs = [
        ("ann", start),
        *[("ann", start + 7 * day)] * 2,
        ("ann", start + 60.5 * day),
        ("bo", start + day),
    ]
    cutoffs_df = create_df(
        spark, [*cutoffs, (None, start + day)], "customer_id string, at timestamp_ntz"
    )
    assert_rows(
        customers.point_in_time_rfm(ledger_df, cutoffs_df, "at").select(RFM_FEATURES),
        [(1, 7, 7.0), (1, 7, 7.0), (11, 50, 50.0)],
    )


def test_outcome_model_uses_chronological_train_test_split(
    spark, tiny, tmp_path, either_size
):
    input_paths = (
        get_table_path(tiny, table)
        for table in ("wallet_txns", "prediction_log", "outcome_feedback")
    )
    scores_df = evaluation.learn_from_outcomes(spark, *input_paths, str(tmp_path))
    expected_sql = f"""
        SELECT prediction_id, (epoch_us(served_at) - epoch_us(max(transaction_start_time))) // 86400000000 AS recency,
            count(*) AS frequency, coalesce(sum(amount), 0) AS monetary, outcome,
            if(row_number() OVER (ORDER BY served_at DESC, prediction_id DESC) <= ceil(count(*) OVER () / 5),
                'test', 'train') AS split
        FROM {PREDICTIONS_WITH_OUTCOMES} JOIN {TXNS} USING (customer_id)
        WHERE outcome IS NOT NULL AND transaction_start_time < served_at GROUP BY prediction_id, served_at, outcome
    """
    assert_matches_sql(scores_df.select(scores_df.columns[:6]), expected_sql, tiny)

    served_df = (
        spark.read.parquet(get_table_path(tiny, "prediction_log"))
        .select("prediction_id", "risk_probability")
        .distinct()
    )
    reloaded_probability = load_model(
        spark, f"{tmp_path}/models", settings.LOGISTIC_REGRESSION
    ).probability()
    scores_pdf = (
        scores_df.join(served_df, "prediction_id")
        .withColumn("reloaded", reloaded_probability)
        .toPandas()
    )
    expected = compute_expected_probabilities(
        scores_pdf[RFM_FEATURES], scores_pdf.outcome, scores_pdf.split == "train"
    )
    np.testing.assert_allclose(scores_pdf.new_probability, expected, atol=1e-8)
    assert scores_pdf.reloaded.equals(scores_pdf.new_probability)
    test_pdf = scores_pdf[scores_pdf.split == "test"]
    metrics = dict(
        Registry(spark, f"{tmp_path}/registry")
        .run_log()
        .select("entry_key", "entry_value")
        .collect()
    )
    for name, score in (
        ("served_auc", test_pdf.risk_probability),
        ("new_auc", test_pdf.new_probability),
    ):
        assert [*scores_pdf[name].unique(), metrics[name]] == pytest.approx(
            [compute_pairwise_auc(score, test_pdf.outcome)] * 2
        )
    assert (metrics["n_predictions"], metrics["class_1_count"]) == (
        len(scores_pdf),
        scores_pdf.outcome.sum(),
    )


def test_main_risk_driver_requires_positive_effect_and_breaks_ties_by_name(spark):
    rows = [(0.9, 0.25, 0.25), (0.6, -0.5, 0.5), (0.5, 0.0, -0.125)]
    effects_df = create_df(
        spark, rows, "risk_probability double, b_effect double, a_effect double"
    )
    assert_rows(
        rank_risk_drivers(effects_df, ["b", "a"]),
        [
            ("High Risk", "a", 2, 0.375, 0.375, 2, 1),
            ("High Risk", "b", 2, -0.125, 0.375, 0, 2),
            ("Low Risk", "a", 1, -0.125, 0.125, 0, 1),
            ("Low Risk", "b", 1, 0.0, 0.0, 0, 2),
        ],
    )


def test_wide_forest_effects_are_additive_per_customer_and_category(
    spark, tiny, tmp_path
):
    forest_args = (
        settings.WIDE_FOREST,
        "wide_forests.parquet",
        "wide_forest_trees.parquet",
    )
    drivers_df = scoring.find_risk_drivers(
        spark, get_table_path(tiny, "wallet_txns"), tiny, str(tmp_path), *forest_args
    )
    effects_pdf = Table(spark, f"{tmp_path}/effects").read().toPandas()
    expected_totals = effects_pdf.risk_probability - effects_pdf.base_value
    np.testing.assert_allclose(
        effects_pdf.filter(regex="_effect$").sum(axis=1), expected_totals, atol=1e-12
    )
    expected_means = expected_totals.groupby(
        np.where(effects_pdf.risk_probability > 0.5, "High Risk", "Low Risk")
    ).mean()
    assert_rows(
        drivers_df.groupBy("risk_category").sum("mean_effect"), expected_means.items()
    )


def test_published_table_contains_unrounded_features_flags_and_labels(spark, odd):
    source_dfs = [
        QUERIES[name](spark, odd)
        for name in ("customer_wide_features", "customer_fraud_flag", "label_customers")
    ]
    expected_df = (
        source_dfs[0]
        .join(source_dfs[1], "customer_id")
        .join(source_dfs[2], "customer_id")
    )
    published_df = QUERIES["publish_customer_table"](spark, odd)
    assert published_df.dtypes == expected_df.dtypes
    assert_rows(published_df, expected_df)


def test_published_csv_is_well_formed_with_one_row_per_current_customer(
    spark, tmp_path
):
    for run, ids in enumerate((["gone", *EDGE_CASE_IDS], EDGE_CASE_IDS)):
        records = [
            {"customer_id": customer_id, customers.TIME_COLUMN: datetime(2024, 1, day)}
            for day, customer_id in enumerate(ids, 1)
        ]
        ledger_path = write_parquet(
            tmp_path / f"{run}.parquet", records, schemas.TRANSACTIONS
        )
        published_df = customer_jobs.publish_customers(
            spark, ledger_path, str(tmp_path / "out")
        )
        assert_rows(published_df.select("customer_id"), zip(ids))
        actual_ids = []
        for path in (tmp_path / "out/customers").glob("*.csv"):
            with path.open(newline="", encoding="utf-8") as file:
                actual_ids += [
                    row["customer_id"] for row in csv.DictReader(file, strict=True)
                ]
        assert sorted(actual_ids) == sorted(ids)
