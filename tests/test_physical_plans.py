"""Tests for the physical plan properties that let queries scale to very large ledgers."""

import re
from collections.abc import Iterator
from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import DataFrame

from riskloom.jobs.ledger import merge_exports
from riskloom.operators import customers, exports
from riskloom.runtime import checkpoint
from riskloom.sources.data_folder import get_table_path, read
from riskloom.sources.tables import Table
from tests.support import QUERIES


def get_explain_output(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@pytest.fixture
def plan_of(spark, tiny, monkeypatch):
    """Return a function that concatenates the plans of a query's checkpoints, followed by its final plan."""
    plans, dataframe_cls = [], type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        lambda df: plans.append(get_explain_output(df)) or original_checkpoint(df),
    )

    def explain(query_name: str) -> str:
        result_df = QUERIES[query_name](spark, tiny)
        return "".join([*plans, get_explain_output(result_df)])

    return explain


def get_operators_before_shuffle(df: DataFrame) -> list[list[str]]:
    """For each bucketed scan, list the operators from the scan to the first shuffle (empty if no shuffle follows)."""

    def walk(node, ancestors: list[str]) -> Iterator[list[str]]:
        path = [node.nodeName(), *ancestors]
        if path[0].startswith("Scan parquet") and node.bucketedScan():
            yield path[: path.index("Exchange")] if "Exchange" in path else []
        for i in range(node.children().size()):
            yield from walk(node.children().apply(i), path)

    return list(walk(df._jdf.queryExecution().executedPlan().initialPlan(), []))


def get_scanned_columns(plan: str) -> set[str]:
    return {
        name
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
        for name in re.findall(r"(\w+):", schema)
    }


def test_rfm_prunes_columns_and_shuffles_only_partial_sums(plan_of):
    plan = plan_of("customer_rfm")
    assert get_scanned_columns(plan) == {
        "customer_id",
        "amount",
        "transaction_start_time",
    }
    assert plan.count("hashpartitioning") == 1 and "partial_sum" in plan


@pytest.mark.parametrize(
    "name",
    [
        "customer_rfm",
        "rfm_with_pricing_strategy",
        "fraud_class_shares",
        "profile_correlations",
    ],
)
def test_input_is_scanned_once(plan_of, name):
    assert plan_of(name).count("ReadSchema") == 1


def test_correlations_shuffle_only_partial_moments(plan_of):
    operators = " ".join(
        re.findall(r"^\(\d+\) (\w+)", plan_of("profile_correlations"), re.MULTILINE)
    )
    assert re.search("Generate (Filter |Project )*HashAggregate Exchange", operators)


def test_large_merge_does_not_shuffle_stored_ledger(spark, tiny, tmp_path, as_if_large):
    merge_exports(
        spark,
        get_table_path(tiny, "wallet_txns"),
        get_table_path(tiny, "txn_export_lines"),
        str(tmp_path),
    )
    ledger_df = Table(spark, f"{tmp_path}/ledger").read()
    changes_df = exports.detect_ledger_changes(
        ledger_df, checkpoint(exports.to_ledger(read(spark, tiny, "wallet_txns")))
    )
    [join_operators] = get_operators_before_shuffle(changes_df)
    assert join_operators.count("SortMergeJoin") == 2
    changes_df = checkpoint(changes_df)
    assert get_operators_before_shuffle(
        exports.apply_changes(ledger_df, changes_df)
    ) == [[]]
    [agg_operators] = get_operators_before_shuffle(
        customers.reaggregate(
            ledger_df, changes_df, customers.get_affected_customers(changes_df)
        )
    )
    assert agg_operators[-1] == "HashAggregate"


def test_category_filter_is_pushed_down(plan_of):
    assert "EqualTo(product_category,financial_services)" in plan_of(
        "customer_loan_balances"
    )


def test_outcome_join_reuses_deduplication_shuffle(plan_of, as_if_large):
    assert plan_of("credit_score_bands").count("hashpartitioning(prediction_id") == 2


@pytest.mark.parametrize("name", ["top_category_values", "preview_transactions"])
def test_top_n_queries_apply_partial_limit_before_shuffle(plan_of, name):
    assert re.search(r"(row_number|dense_rank)\(.*, Partial", plan_of(name))


@pytest.mark.parametrize(
    "name",
    [
        "score_saved_logistic",
        "export_quality_report",
        "fraud_class_shares",
        "profile_correlations",
        "density_curves",
        "amount_outliers",
        "served_roc_curve",
        "feature_drift_report",
    ],
)
def test_plan_has_no_cross_join_python_udf_or_unpartitioned_window(
    plan_of, as_if_large, name
):
    plan = plan_of(name)
    assert not re.search("Cartesian|NestedLoop|Python", plan)
    assert not re.search(
        r"windowspecdefinition\((specifiedwindowframe|\S+ (ASC|DESC))", plan
    )
