"""Test running totals, quantiles, ROC and sketches against direct computation on skewed data."""

import random
from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from riskloom.operators import profiling, roc, sketches
from riskloom.operators.distribution import Distribution, box_plots, numeric_series
from riskloom.operators.ordered import OrderedGroups
from riskloom.plans.monitoring_sql import PREDICTIONS_WITH_OUTCOMES
from tests.support import (
    QUERIES,
    assert_rows,
    connect_duckdb,
    create_df,
    compute_pairwise_auc,
)

SKEWED_GROUP_KEYS = ["hot"] * 8 + ["cold", None]


def test_skewed_group_is_split_across_partitions(spark, as_if_large):
    df = spark.range(8000).select(lit("hot").alias("group"), "id", lit(1).alias("one"))
    ordered = OrderedGroups.of(df, ["group"], "id", descending=True)
    assert ordered.rows.groupBy("_slice").count().agg(F.max("count")).first()[0] < 2000
    totals_df = ordered.with_neighbours("id", col("id")).running_totals("one")
    assert_rows(
        totals_df.select("id", "one_before", "one_total", "id_previous", "id_next"),
        [
            (i, 7999 - i, 8000, i + 1 if i < 7999 else None, i - 1 if i else None)
            for i in range(8000)
        ],
    )


def test_summary_statistics_match_numpy(spark, either_size):
    rng = random.Random(1)
    rows = [
        (
            rng.choice(SKEWED_GROUP_KEYS),
            rng.choice([1e9, 1e9 + rng.lognormvariate(3, 2)]),
        )
        for _ in range(3000)
    ]
    summary_df = Distribution.of(
        create_df(spark, rows, "group string, x double"),
        numeric_series(["x"]),
        ["group"],
    ).summary()
    expected = []
    for group in set(SKEWED_GROUP_KEYS):
        x = np.array([value for key, value in rows if key == group])
        expected.append(
            (
                group,
                "x",
                len(x),
                x.mean(),
                x.std(ddof=1),
                *np.percentile(x, [0, 25, 50, 75, 100]),
            )
        )
    assert_rows(summary_df, expected)


def test_constant_column_has_zero_stddev_and_null_correlation(spark):
    df = spark.range(1001, numPartitions=7).select(
        lit(0.1).alias("x"), col("id").alias("y")
    )
    assert Distribution.of(df, numeric_series(["x"])).summary().select(
        "mean", "std"
    ).first() == (0.1, 0.0)
    assert_rows(
        profiling.compute_correlations(df, ["x", "y"]).drop("pair_count"),
        [("x", "x", None), ("x", "y", None), ("y", "x", None), ("y", "y", 1.0)],
    )


def test_box_plot_whisker_is_clamped_to_quartile(spark):
    distribution = Distribution.of(
        create_df(spark, [(0.0,), (100.0,), (100.0,), (100.0,)], "x double"),
        numeric_series(["x"]),
    )
    box = box_plots(distribution.counts, distribution.summary()).first()
    assert (box["q1"], box["low_whisker"], box["low_outliers"]) == (75.0, 75.0, 1)


def test_roc_auc_matches_pairwise_auc(spark, either_size):
    rng = random.Random(2)
    scores = [round(rng.random(), rng.choice([1, 6])) for _ in range(3000)]
    rows = [
        (rng.choice(SKEWED_GROUP_KEYS), score, int(rng.random() < score))
        for score in scores
    ]
    scored_df = create_df(
        spark, [*rows, ("one class", 0.5, 1)], "group string, score double, label int"
    )
    expected = {
        group: compute_pairwise_auc(*zip(*(row[1:] for row in rows if row[0] == group)))
        for group in set(SKEWED_GROUP_KEYS)
    }
    auc_df = roc.roc_auc(scored_df, ["group"], "score", "label").select(
        "group", "roc_auc"
    )
    assert_rows(auc_df, [*expected.items(), ("one class", None)])
    curve_pdf = (
        roc.compute_simplified_roc_curve(scored_df, ["group"], "score", "label")
        .where("group = 'hot'")
        .toPandas()
    )
    curve_pdf = curve_pdf.sort_values("point_no")
    assert list(curve_pdf.point_no) == list(range(len(curve_pdf)))
    assert np.trapezoid(curve_pdf.tpr, curve_pdf.fpr) == pytest.approx(
        expected["hot"], abs=1e-12
    )


def test_approx_roc_auc_is_accurate_for_clustered_or_tied_scores(spark):
    rng = random.Random(3)
    transforms = {
        "crowded": lambda x: 0.5 + x * 1e-9,
        "tied": lambda x: round(x * 2) / 2,
        "even": lambda x: x,
    }
    groups = {}
    for name, transform in transforms.items():
        for size in (3, 40, 20_000):
            samples = [rng.random() for _ in range(size)]
            groups[f"{name}{size}"] = [
                (transform(x), int(rng.random() < x)) for x in samples
            ] + [(0.5, 0), (0.5, 1)]
    rows = [(group, *pair) for group, pairs in groups.items() for pair in pairs]
    scored_df = create_df(
        spark, rows, "group string, score double, label int"
    ).repartition(16)
    estimates_df = roc.approx_roc_auc(scored_df, ["group"], "score", "label").select(
        "group", "auc_estimate"
    )
    exact_aucs = {
        group: compute_pairwise_auc(*zip(*pairs)) for group, pairs in groups.items()
    }
    assert dict(estimates_df.collect()) == pytest.approx(exact_aucs, abs=0.003)


@pytest.fixture(params=["odd", "medium"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_weekly_roc_auc_is_within_tolerance(spark, data):
    groups = defaultdict(list)
    labeled_sql = f"SELECT week_start, model_name, p, outcome FROM {PREDICTIONS_WITH_OUTCOMES} WHERE outcome NOT NULL"
    for week, model, score, outcome in (
        connect_duckdb(data).execute(labeled_sql).fetchall()
    ):
        groups[week, model].append((score, outcome))
    for week, model, positives, negatives, estimate in QUERIES["approx_weekly_roc_auc"](
        spark, data
    ).collect():
        scores, outcomes = zip(*groups.pop((week, model)))
        assert (positives, negatives) == (outcomes.count(1), outcomes.count(0))
        assert estimate == (
            pytest.approx(compute_pairwise_auc(scores, outcomes), abs=0.003)
            if positives * negatives
            else None
        )
    assert not groups


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, data):
    estimates = QUERIES["approx_numeric_quantiles"](spark, data).collect()
    transactions_pdf = (
        connect_duckdb(data).execute("SELECT amount, txn_value FROM wallet_txns").df()
    )
    assert len(estimates) == 14
    for column, percent, count, estimate in estimates:
        values = transactions_pdf[column].dropna().to_numpy()
        assert count == len(values) and estimate in values
        assert (values < estimate).sum() <= (percent / 100 + 0.001) * count + 1
        assert (values <= estimate).sum() >= (percent / 100 - 0.001) * count - 1


def test_approx_distinct_counts_are_within_tolerance(spark, data):
    estimates = QUERIES["approx_distinct_counts"](spark, data).collect()
    connection = connect_duckdb(data)
    month_expr = "strftime(transaction_start_time, '%Y-%m')"
    [(month_count,)] = connection.execute(
        f"SELECT count(DISTINCT {month_expr}) FROM wallet_txns"
    ).fetchall()
    assert len(estimates) == 4 * (month_count + 1)
    for period, column, count, estimate in estimates:
        exact_sql = f"SELECT count({column}), count(DISTINCT {column}) FROM wallet_txns WHERE ? IN ('all', {month_expr})"
        [(non_null_count, distinct_count)] = connection.execute(
            exact_sql, [period]
        ).fetchall()
        assert (count, estimate) == (
            non_null_count,
            pytest.approx(distinct_count, rel=0.03),
        )


def test_distinct_estimate_is_invariant_to_duplicates_and_row_order(spark):
    df = spark.range(200_000).select(
        col("id").cast("string"), lit(datetime(2024, 1, 9)).alias("time")
    )
    duplicated_df = df.union(df).repartition(13)
    baseline_df, result_df = (
        sketches.estimate_distinct_counts(input_df, ["id"], "time")
        for input_df in (df, duplicated_df)
    )
    assert_rows(
        result_df, baseline_df.withColumn("value_count", col("value_count") * 2)
    )


def test_finds_frequent_values_with_counts_within_tolerance(spark, data):
    estimates = QUERIES["approx_frequent_values"](spark, data).collect()
    for column in ("customer_id", "subscription_id", "product_id"):
        counts = Counter(
            connect_duckdb(data)
            .execute(f"SELECT {column} FROM wallet_txns")
            .df()[column]
            .dropna()
        )
        total = counts.total()
        reported = {
            value: (count, estimate)
            for name, value, count, estimate in estimates
            if name == column
        }
        assert {
            value for value, count in counts.items() if count >= 0.01 * total
        } <= set(reported)
        for value, (count, estimate) in reported.items():
            assert count == total and counts[value] >= 0.005 * total
            assert abs(estimate - counts[value]) <= 0.001 * total


def test_sketches_merged_across_partitions_stay_within_error_bounds(spark, monkeypatch):
    monkeypatch.setattr(sketches, "MERGE_GROUPS", 5)
    size = 2_000_000
    name_expr = expr(
        "CASE WHEN id % 3 = 0 THEN '' WHEN id < 30000 THEN 'early' WHEN id % 250 = 1 THEN 'rare' END"
    )
    df = spark.range(size, numPartitions=40).withColumn(
        "name", coalesce(name_expr, col("id").cast("string"))
    )
    frequent_counts = dict(
        sketches.find_frequent_values(df, ["name"])
        .select("column_value", "count_estimate")
        .collect()
    )
    assert frequent_counts == pytest.approx(
        {"": size / 3, "early": 20_000}, abs=size / 1000
    )
    quantiles = dict(
        sketches.quantiles(df, ["id"]).select("percent_no", "estimate").collect()
    )
    assert quantiles == pytest.approx(
        {percent: size * percent / 100 for percent in sketches.PERCENTS},
        abs=size / 1000,
    )


def test_sketches_handle_empty_input(spark, empty):
    for name in (
        "approx_numeric_quantiles",
        "approx_frequent_values",
        "approx_weekly_roc_auc",
    ):
        assert QUERIES[name](spark, empty).isEmpty()
    assert_rows(
        QUERIES["approx_distinct_counts"](spark, empty).drop("column_name"),
        [("all", 0, 0)] * 4,
    )
