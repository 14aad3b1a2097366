"""Test that splits have exact sizes and depend only on IDs, labels and the seed."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import avg, col, desc, floor, when

from riskloom.operators import split
from tests.support import QUERIES, assert_rows, create_df


def labelled(spark, num_rows: int):
    label = when(col("id") % 10 < 3, 1).when(col("id") % 10 < 9, 0)
    return spark.range(num_rows).select(col("id").cast("string"), label.alias("label"))


@settings(deadline=None, derandomize=True)
@given(st.integers(2, 10**12), st.integers(2, 10**12))
def test_quotas_sum_to_test_size_and_preserve_label_proportions(negatives, positives):
    quotas = split.allocate_test_quotas({0: negatives, 1: positives}, 0.2)
    test_size = -(-(negatives + positives) // 5)
    assert sum(quotas.values()) == test_size
    assert (
        abs(quotas[1] * (negatives + positives) - test_size * positives) * 2
        <= negatives + positives
    )


def test_stratified_split_matches_label_quotas(spark):
    split_df = split.stratified_split(labelled(spark, 10_007), "id", "label")
    expected = [
        (0, "test", 1201),
        (0, "train", 4803),
        (1, "test", 601),
        (1, "train", 2402),
        (None, "unlabelled", 1000),
    ]
    assert_rows(split_df.groupBy("label", "split").count(), expected)


def test_even_split_preserves_class_balance(spark):
    df = create_df(spark, [(str(i), i // 4) for i in range(8)], "id string, label int")
    counts_df = (
        split.stratified_split(df, "id", "label", test_share=0.5)
        .groupBy("label", "split")
        .count()
    )
    assert [row["count"] for row in counts_df.collect()] == [2] * 4


def test_split_depends_on_seed_but_not_partitioning_or_search_depth(spark, request):
    df = labelled(spark, 3000)
    baseline = split.stratified_split(df, "id", "label").collect()
    assert set(split.stratified_split(df, "id", "label", seed=1).collect()) != set(
        baseline
    )
    request.getfixturevalue("as_if_large")
    assert_rows(
        split.stratified_split(df.orderBy(desc("id")).repartition(5), "id", "label"),
        baseline,
    )


def test_random_split_is_uniform_across_id_deciles(spark):
    split_df = split.random_split(labelled(spark, 20_000), "id")
    decile = floor(col("id").cast("int") / 2000)
    test_fractions = (
        split_df.groupBy(decile).agg(avg(split.is_test().cast("int"))).collect()
    )
    assert [fraction for _, fraction in test_fractions] == pytest.approx(
        [0.2] * 10, abs=0.03
    )
    assert split_df.where(split.is_test()).count() == 4000


def test_single_row_is_assigned_to_test_set(spark):
    assert_rows(
        split.random_split(create_df(spark, [("a",)], "id string"), "id"),
        [("a", "test")],
    )


def test_folds_differ_by_at_most_one_row_per_label(spark, as_if_large):
    counts_df = (
        split.assign_stratified_folds(labelled(spark, 1007), "id", "label", 3)
        .groupBy("label", "fold")
        .count()
    )
    expected = [
        (0, 0, 201),
        (0, 1, 201),
        (0, 2, 202),
        (1, 0, 101),
        (1, 1, 101),
        (1, 2, 101),
        (None, None, 100),
    ]
    assert_rows(counts_df, expected)


@pytest.mark.parametrize("labels", [[0, 0, 0, 1], [0, 0, 0], []])
def test_stratified_split_requires_two_rows_per_label(spark, labels):
    df = create_df(
        spark,
        [(str(i), label) for i, label in enumerate(labels)],
        "id string, label int",
    )
    with pytest.raises(ValueError, match="needs at least 2"):
        split.stratified_split(df, "id", "label")


def test_split_job_writes_only_labelled_customers(spark, small):
    split_pdf = QUERIES["stratified_split"](spark, small).toPandas()
    assert set(split_pdf.risk_label) == {0, 1} and split_pdf.customer_id.is_unique
    assert split_pdf.split.value_counts().to_dict() == {"train": 680, "test": 170}
