"""Tests for secondary job outputs: quarantine tables, report tables and run log entries."""

from datetime import datetime

import pytest
from pyspark.sql.functions import posexplode

from riskloom import schemas, settings
from riskloom.jobs import profiling, scoring, training
from riskloom.models.model import Model
from riskloom.plans import profiling_sql, scoring_sql
from riskloom.plans.shared_sql import CUSTOMER_ACTIVITY
from riskloom.sources.data_folder import get_table_path
from riskloom.sources.registry import Registry
from riskloom.sources.tables import Table
from tests.support import assert_matches_sql, assert_rows, write_parquet


def test_explore_transactions_overwrites_all_report_tables(spark, odd, tiny, tmp_path):
    for data_dir in (odd, tiny):
        profiling.explore_transactions(
            spark, get_table_path(data_dir, "wallet_txns"), str(tmp_path)
        )
    sql_by_table = {
        "figures": profiling_sql.EDA_REPORT,
        "bins": profiling_sql.TRANSACTION_HISTOGRAMS,
        "densities": profiling_sql.DENSITY_CURVES,
        "outliers": profiling_sql.AMOUNT_OUTLIERS,
    }
    for table_name, expected_sql in sql_by_table.items():
        actual_df = (
            Table(spark, str(tmp_path / table_name))
            .read()
            .withColumnRenamed("n", "transactions")
        )
        assert_matches_sql(actual_df, expected_sql, tiny)


def test_valid_and_rejected_requests_are_written_separately(spark, odd, tmp_path):
    scoring.validate_requests(
        spark, get_table_path(odd, "score_requests"), str(tmp_path)
    )
    items_df = (
        Table(spark, str(tmp_path))
        .read()
        .select("*", posexplode("items").alias("item_no", "item"))
    )
    valid_df = items_df.select("request_id", "item_no", "received_at", "item.*")
    assert_matches_sql(valid_df, scoring_sql.ACCEPTED_REQUEST_ITEMS, odd)


def test_incomplete_loan_requests_are_quarantined_with_missing_fields(
    spark, odd, tmp_path
):
    scoring.decide_loans(
        spark, get_table_path(odd, "loan_requests"), odd, str(tmp_path)
    )
    expected_sql = f"""
        SELECT request_id, missing_fields FROM ({scoring_sql.COMPLETE_LOAN_FEATURES}) WHERE missing_fields <> []
    """
    assert_matches_sql(
        Table(spark, str(tmp_path)).quarantine().select("request_id", "missing_fields"),
        expected_sql,
        odd,
    )


def test_unscorable_customers_are_quarantined_with_reasons(spark, odd, tmp_path):
    scoring.assess_portfolio(
        spark, get_table_path(odd, "wallet_txns"), odd, str(tmp_path)
    )
    quarantine_df = Table(spark, str(tmp_path / "customers")).quarantine()
    expected_sql = f"""
        SELECT customer_id, [if(recency IS NULL, 'recency missing', 'monetary too_small')] AS reasons
        FROM {CUSTOMER_ACTIVITY} WHERE recency IS NULL OR monetary < 0
    """
    assert_matches_sql(
        quarantine_df.select("customer_id", "reasons"), expected_sql, odd
    )


def test_best_forest_replaces_production_version_and_logs_feature_importances(
    spark, tiny, tmp_path, monkeypatch
):
    constant_model = Model(settings.LOGISTIC_REGRESSION, (), intercept=0.0)
    monkeypatch.setattr(
        "riskloom.models.learners.fit_logistic", lambda *_: constant_model
    )
    registry = Registry(spark, str(tmp_path / "registry"))
    registry.start_from(Registry(spark, tiny))
    result = training.train_risk_models(
        spark, get_table_path(tiny, "wallet_txns"), str(tmp_path)
    ).first()
    assert (result["lr_auc"], result["best_model"]) == (0.5, settings.RANDOM_FOREST)
    forest_auc = round(result["rf_auc"], 4)
    assert_rows(
        registry.versions()
        .filter("model_name = 'random_forest'")
        .select("model_version", "stage", "auc_score"),
        [
            (1, "Archived", None),
            (2, "Archived", None),
            (3, "Staging", None),
            (4, "Production", forest_auc),
        ],
    )
    assert len(registry.load_serving().trees) == settings.FOREST_TREES
    importances_df = (
        registry.run_log()
        .filter("entry_key LIKE 'feature_importance_%'")
        .select("entry_key", "entry_value")
    )
    importances = dict(importances_df.collect())
    assert max(importances, key=importances.get) == "feature_importance_recency"
    assert len(importances) == 3 and sum(importances.values()) == pytest.approx(1)


def test_auc_is_null_when_minority_class_is_absent_from_test_split(spark, tmp_path):
    transactions = [
        *((f"idle{i}", 1) for i in range(30)),
        ("recent", 20),
        ("active", 28),
        ("active", 28),
    ]
    records = [
        {"customer_id": customer_id, "transaction_start_time": datetime(2024, 1, day)}
        for customer_id, day in transactions
    ]
    ledger_path = write_parquet(
        tmp_path / "ledger.parquet", records, schemas.TRANSACTIONS
    )
    scores_df = training.train_risk_models(
        spark,
        ledger_path,
        str(tmp_path / "out"),
        recipe=training.TrainingConfig(trees=5),
    )
    assert scores_df.filter("risk_label = 0 AND split = 'train'").count() == 2
    assert_rows(
        scores_df.select("lr_auc", "rf_auc", "best_model").distinct(),
        [(None, None, "logistic_regression")],
    )
