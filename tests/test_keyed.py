"""Tests for joins on skewed keys."""

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from riskloom.operators.keyed import join_skew_safe
from tests.support import assert_rows, create_df


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, how):
    skewed_df = spark.range(900).withColumn(
        "key", when(col("id") < 600, 0).when(col("id") < 890, col("id"))
    )
    lookup_df = create_df(
        spark,
        [(0, "a"), (0, "b"), (700, "c"), (None, "d"), (5000, "e")],
        "key long, fact string",
    )
    assert_rows(
        join_skew_safe(skewed_df, lookup_df, ["key"], how),
        skewed_df.join(lookup_df, "key", how),
    )


def test_hot_key_is_distributed_across_partitions(spark, as_if_large):
    joined_df = join_skew_safe(
        spark.range(8000).withColumn("key", lit(0)),
        create_df(spark, [(0,)], "key int"),
        ["key"],
    )
    assert (
        max(
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        )
        < 4000
    )
