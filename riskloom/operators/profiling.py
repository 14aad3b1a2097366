"""Data profiling: missing values, categories, correlations, previews and outliers."""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    covar_pop,
    desc,
    explode,
    expr,
    get,
    inline,
    lit,
    pmod,
    row_number,
    sort_array,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from riskloom import schemas
from riskloom.functions.risk import has_valid_label, loan_transaction_type
from riskloom.functions.values import bin_index, number, null_to_zero, nan_to_null
from riskloom.operators.distribution import (
    SERIES_COLUMN,
    text_series,
    outlier_bounds,
    stack,
    value_counts,
)
from riskloom.runtime import checkpoint, create_local_dataframe
from riskloom.settings import HISTOGRAM_BINS, RFM

PREVIEW_ROWS = 5
TOP_VALUES = 10
RFM_PLOTS = {
    "recency_frequency": ("recency", "frequency"),
    "frequency_monetary": ("frequency", "monetary"),
}


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, type, table shape, missing count and time range, in one scan."""
    timestamp_cols = [
        field.name for field in df.schema if field.dataType == schemas.TIME
    ]
    null_timestamp = lit(None).cast(schemas.TIME)
    total_rows = count("*")
    total_columns = lit(len(df.columns))
    column_stats = [
        struct(
            lit(field.name).alias("column_name"),
            lit(position).alias("column_no"),
            lit(
                "timestamp"
                if field.name in timestamp_cols
                else field.dataType.simpleString()
            ).alias("data_type"),
            total_rows.alias("total_rows"),
            total_columns.alias("total_columns"),
            (total_rows - count(nan_to_null(field))).alias("missing_count"),
            (
                F.min(field.name) if field.name in timestamp_cols else null_timestamp
            ).alias("earliest"),
            (
                F.max(field.name) if field.name in timestamp_cols else null_timestamp
            ).alias("latest"),
        )
        for position, field in enumerate(df.schema, start=1)
    ]
    return df.agg(array(*column_stats).alias("facts")).select(inline("facts"))


def profile_table(df: DataFrame, categorical_cols: Sequence[str]) -> DataFrame:
    """Extend ``profile_columns`` with the sorted distinct values of each categorical column."""
    category_values = (
        count_categories(df, categorical_cols)
        .groupBy(col(SERIES_COLUMN).alias("column_name"))
        .agg(sort_array(collect_list("value")).alias("distinct_values"))
    )
    distinct_values = when(
        col("column_name").isin(*categorical_cols), coalesce("distinct_values", array())
    )
    profile = profile_columns(df)
    return profile.join(category_values, "column_name", "left").select(
        *profile.drop("earliest", "latest").columns,
        distinct_values.alias("distinct_values"),
        "earliest",
        "latest",
    )


def count_missing_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the count and percentage of null or NaN values per table and column, omitting complete columns."""
    profiles = (
        profile_columns(df).withColumn("table_name", lit(name))
        for name, df in tables.items()
    )
    missing_percent = (100 * col("missing_count") / col("total_rows")).alias(
        "missing_percent"
    )
    incomplete = reduce(DataFrame.unionByName, profiles).filter(
        col("missing_count") > 0
    )
    return incomplete.select(
        "table_name", "column_name", "missing_count", missing_percent
    )


def count_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows (``n``) per column (``series``) and non-null ``value``, as an exact string, in one scan."""
    return value_counts(
        stack(df, text_series(columns)).filter(col("value").isNotNull())
    )


def get_top_values(
    df: DataFrame, columns: Sequence[str], limit: int = TOP_VALUES
) -> DataFrame:
    """Return the most frequent values of each column, breaking ties lexicographically.

    Spark applies the rank limit in every task before the shuffle, so no task sees all values of a column.
    """
    rank_window = Window.partitionBy(SERIES_COLUMN).orderBy(desc("n"), "value")
    ranked = count_categories(df, columns).select(
        SERIES_COLUMN, row_number().over(rank_window), "value", "n"
    )
    return ranked.toDF("column_name", "rank_no", "column_value", "row_count").filter(
        col("rank_no") <= limit
    )


def compute_class_distribution(
    df: DataFrame, label_col: str, *aggregates: Column
) -> DataFrame:
    """Compute the count ``n``, ``share``, ``ratio`` to class 0 and any extra ``aggregates`` per non-null label."""
    class_stats = (
        df.filter(col(label_col).isNotNull())
        .groupBy(label_col)
        .agg(count("*").alias("n"), *aggregates)
    )
    class_stats = checkpoint(class_stats)
    class_zero_count = F.sum(when(col(label_col) == 0, col("n")))
    totals = class_stats.select(
        struct(F.sum("n").alias("all"), class_zero_count.alias("zero"))
    )
    return class_stats.withColumn("totals", totals.scalar()).select(
        label_col,
        "n",
        (col("n") / col("totals.all")).alias("share"),
        try_divide("n", "totals.zero").alias("ratio"),
        *class_stats.columns[2:],
    )


def build_mean_rfm_aggregates() -> list[Column]:
    """Build the mean_recency, mean_frequency and mean_monetary aggregates, ignoring null and NaN."""
    return [avg(number(name)).alias(f"mean_{name}") for name in RFM]


def profile_risk_labels(customers: DataFrame) -> DataFrame:
    """Compute the count, share, class imbalance and mean RFM of low-risk and high-risk customers."""
    profile = compute_class_distribution(
        customers.filter(has_valid_label()), "risk_label", *build_mean_rfm_aggregates()
    )
    column_renames = {
        "n": "customers",
        "share": "customer_share",
        "ratio": "ratio_to_low_risk",
    }
    return profile.withColumnsRenamed(column_renames)


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the long-format Pearson correlation matrix in one scan, using pairwise-complete rows.

    The correlation is null if either column is constant over those rows. This is checked with min and max,
    because rounding error can leave the variance slightly above zero. Rows are exploded into pairs only inside
    generated code, before the partial aggregate. One wide aggregate would be too large for code generation.
    """
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    numeric_df = df.select(
        [number(name).alias(f"c{index}") for index, name in enumerate(columns)]
    )
    pairs_sql = ", ".join(
        f"struct({pair_id} AS pair, c{a} AS x, c{b} AS y)"
        for pair_id, (a, b) in enumerate(pairs)
    )
    pearson = try_divide(covar_pop("x", "y"), stddev_pop("x") * stddev_pop("y"))
    pair_stats = (
        numeric_df.selectExpr(f"inline(array({pairs_sql}))")
        .dropna()
        .groupBy("pair")
        .agg(
            count("*").alias("n"),
            when(expr("min(x) < max(x) AND min(y) < max(y)"), pearson).alias("r"),
        )
    )
    matrix_cells = [
        {"pair": pair_id, "column_a": columns[a], "column_b": columns[b]}
        for pair_id, pair in enumerate(pairs)
        for a, b in sorted({pair, pair[::-1]})
    ]
    schema = schemas.struct(
        pair=schemas.INT, column_a=schemas.TEXT, column_b=schemas.TEXT
    )
    clamped_corr = expr(
        "CASE WHEN column_a = column_b OR abs(r) > 1 THEN signum(r) ELSE r END"
    )
    return (
        create_local_dataframe(df.sparkSession, matrix_cells, schema)
        .join(pair_stats, "pair", "left")
        .select(
            "column_a",
            "column_b",
            null_to_zero("n").alias("pair_count"),
            clamped_corr.alias("correlation"),
        )
    )


def compute_scatter_density(
    customers: DataFrame,
    plots: Mapping[str, tuple[str, str]] = RFM_PLOTS,
    bins: int = HISTOGRAM_BINS,
) -> DataFrame:
    """Count labelled customers in 2D bins so that scatter plots can be rendered at any data volume."""
    axes = {
        plot: struct(number(x).alias("x"), number(y).alias("y"))
        for plot, (x, y) in plots.items()
    }
    stacked = stack(customers.filter(has_valid_label()), axes, "risk_label")
    points = stacked.select(
        col(SERIES_COLUMN).alias("plot"), "value.x", "value.y", "risk_label"
    ).dropna()
    axis_ranges = points.groupBy("plot").agg(
        *(
            struct(F.min(axis).alias("min"), F.max(axis).alias("max")).alias(f"{axis}s")
            for axis in "xy"
        )
    )
    bin_cols = [
        bin_index(col(axis), col(f"{axis}s.min"), col(f"{axis}s.max"), bins).alias(
            f"{axis}_bin"
        )
        for axis in "xy"
    ]
    points_with_ranges = points.join(broadcast(axis_ranges), "plot")
    return points_with_ranges.groupBy("plot", *bin_cols, "risk_label").agg(
        count("*").alias("customers")
    )


def get_earliest_transactions(
    transactions: DataFrame, limit: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the earliest distinct transactions in each of the ``all``, ``loan`` and ``repayment`` lists.

    A timestamp cutoff avoids sorting or deduplicating the full table: any ``limit`` distinct timestamps give
    an upper bound for a list's first rows, and the minimum of each hash bucket is a cheap source of early,
    distinct timestamps.
    """
    start_time = col("transaction_start_time")
    list_window = Window.partitionBy("list_name")
    tagged_transactions = transactions.select(
        explode(array(lit("all"), loan_transaction_type())).alias("list_name"),
        *(nan_to_null(field) for field in transactions.schema),
    ).filter(col("list_name").isNotNull())
    cutoffs = (
        tagged_transactions.groupBy(
            "list_name", pmod(F.hash(start_time), lit(16 * limit))
        )
        .agg(F.min(start_time).alias("earliest"))
        .groupBy("list_name")
        .agg(get(sort_array(collect_list("earliest")), limit - 1).alias("bound"))
    )
    return (
        tagged_transactions.join(broadcast(cutoffs), "list_name")
        .filter(col("bound").isNull() | (start_time <= col("bound")))
        .distinct()
        .withColumn(
            "row_no",
            row_number().over(
                list_window.orderBy(start_time.asc_nulls_last(), "transaction_id")
            ),
        )
        .filter(col("row_no") <= limit)
        .select("list_name", "row_no", *transactions.columns)
    )


def amount_outliers(transactions: DataFrame, summary: DataFrame) -> DataFrame:
    """Return the distinct transactions outside the IQR outlier bounds of the ``amount`` series in ``summary``."""
    low, high = outlier_bounds(col("p25"), col("p75"))
    bounds = summary.filter(col(SERIES_COLUMN) == "amount").select(
        struct(low.alias("low"), high.alias("high"))
    )
    amount = number("amount")
    side = when(amount < col("bounds.low"), "low").when(
        amount > col("bounds.high"), "high"
    )
    return (
        transactions.withColumn("bounds", bounds.scalar())
        .select("transaction_id", "customer_id", "amount", side.alias("side"))
        .filter(col("side").isNotNull())
        .distinct()
    )
