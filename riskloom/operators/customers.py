"""Customer-level aggregations of transactions.

All aggregations use fixed-size state, so they tolerate skew: partial aggregation reduces even a customer
with a third of the ledger to one row per task before the shuffle.
"""

import warnings

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    dayofmonth,
    hour,
    inline,
    isnull,
    last_day,
    lead,
    lit,
    min_by,
    month,
    stddev_samp,
    struct,
    to_date,
    when,
    year,
)

from riskloom.functions.risk import is_financial_service, loan_transaction_type
from riskloom.functions.times import month_start, full_days_between
from riskloom.functions.values import number, null_to_zero, quoted, nan_to_null
from riskloom.operators.exports import apply_changes
from riskloom.operators.keyed import fits_broadcast, join_skew_safe
from riskloom.operators.ordered import OrderedGroups
from riskloom.runtime import checkpoint, collect_timestamp_literal
from riskloom.settings import COUNT_FEATURES, RFM, WIDE_FEATURES

TIME_COLUMN = "transaction_start_time"


def _drop_null_customers(df: DataFrame) -> DataFrame:
    return df.filter(col("customer_id").isNotNull())


def _monetary_statistics() -> dict[str, Column]:
    amount = number("amount")
    value = number("txn_value")
    return {
        "total_amount": F.sum(amount),
        "average_amount": avg(amount),
        "amount_std": stddev_samp(amount),
        "amount_min": F.min(amount),
        "amount_max": F.max(amount),
        "value_sum": F.sum(value),
        "value_mean": avg(value),
    }


def _aggregate_by_customer(
    transactions: DataFrame, statistics: dict[str, Column]
) -> DataFrame:
    """Compute ``statistics`` per customer, filling null results with 0."""
    agg_exprs = [
        null_to_zero(statistic).alias(name) for name, statistic in statistics.items()
    ]
    return _drop_null_customers(transactions).groupBy("customer_id").agg(*agg_exprs)


def customer_aggregates(transactions: DataFrame) -> DataFrame:
    """Compute each customer's transaction count and monetary statistics (sum, mean, std, min and max)."""
    return _aggregate_by_customer(
        transactions, {"total_transactions": count("*"), **_monetary_statistics()}
    )


def _wide_statistics() -> dict[str, Column]:
    monetary_statistics = _monetary_statistics()
    statistics = {
        "total_transactions": count("*"),
        "total_value": monetary_statistics["value_sum"],
        "transaction_hour_mean": avg(hour(TIME_COLUMN)),
        **monetary_statistics,
        **{
            name: count_if(col(column) == value)
            for name, (column, value) in COUNT_FEATURES.items()
        },
    }
    return {name: statistics[name].cast("double") for name in WIDE_FEATURES}


def wide_features(transactions: DataFrame) -> DataFrame:
    """Compute the 26 model features per customer, in ``settings.WIDE_FEATURES`` order."""
    return _aggregate_by_customer(transactions, _wide_statistics())


def fraud_flags(transactions: DataFrame) -> DataFrame:
    """Return each customer's maximum fraud label, or 0 if they have none."""
    return _aggregate_by_customer(
        transactions, {"fraud_result_max": F.max("fraud_result")}
    )


def build_all_features(transactions: DataFrame) -> DataFrame:
    """Compute and checkpoint the ``wide_features``, ``fraud_flags`` and ``rfm`` columns in a single scan."""
    statistics = {**_wide_statistics(), "fraud_result_max": F.max("fraud_result")}
    agg_exprs = [
        null_to_zero(statistic).alias(name) for name, statistic in statistics.items()
    ]
    aggregated = transactions.groupBy("customer_id").agg(
        *agg_exprs, *_activity_statistics()
    )
    return with_recency_at_ledger_end(checkpoint(aggregated)).select(
        "customer_id", *statistics, *RFM
    )


def _activity_statistics() -> list[Column]:
    return [
        count("*").alias("frequency"),
        null_to_zero(F.sum(number("amount"))).alias("monetary"),
        F.max(TIME_COLUMN).alias("last_seen_at"),
    ]


def aggregate_activity(transactions: DataFrame, *extra_keys: Column | str) -> DataFrame:
    """Compute the latest timestamp, row count and total amount per customer, for batch or streaming input.

    Rows with a null customer ID are kept as their own group, because they count towards the ledger's latest timestamp.
    """
    return transactions.groupBy("customer_id", *extra_keys).agg(*_activity_statistics())


def with_recency(customer_activity: DataFrame, as_of: Column) -> DataFrame:
    """Add recency (full days inactive at ``as_of``) to ``aggregate_activity`` output, dropping null customer IDs."""
    recency = full_days_between(col("last_seen_at"), as_of).alias("recency")
    other_columns = [
        name for name in customer_activity.columns if name != "customer_id"
    ]
    return _drop_null_customers(customer_activity).select(
        "customer_id", recency, *other_columns
    )


def with_recency_at_ledger_end(activity: DataFrame) -> DataFrame:
    """Add recency as of the latest timestamp in materialised ``aggregate_activity`` output, avoiding a ledger rescan."""
    return with_recency(
        activity, collect_timestamp_literal(activity, F.max("last_seen_at"))
    ).drop("last_seen_at")


def rfm(transactions: DataFrame) -> DataFrame:
    """Compute recency, frequency and monetary value per customer, as of the ledger's latest transaction.

    The aggregates are computed eagerly in a single ledger scan and checkpointed.
    """
    return with_recency_at_ledger_end(checkpoint(aggregate_activity(transactions)))


def rfm_with_pricing(transactions: DataFrame) -> DataFrame:
    """Compute RFM and each customer's most frequent pricing strategy, breaking ties by lowest value.

    Recency requires the timestamp column; if it is missing, warn and return the input unchanged.
    """
    if TIME_COLUMN not in transactions.columns:
        warnings.warn(
            f"No {TIME_COLUMN} column: returning the input unchanged", stacklevel=2
        )
        return transactions
    strategy = col("pricing_strategy")
    sort_key = when(strategy.isNotNull(), struct(-col("frequency"), strategy))
    customers = (
        aggregate_activity(transactions, strategy)
        .groupBy("customer_id")
        .agg(
            F.sum("frequency").alias("frequency"),
            F.sum("monetary").alias("monetary"),
            F.max("last_seen_at").alias("last_seen_at"),
            min_by(strategy, sort_key).alias("pricing_strategy"),
        )
    )
    return with_recency_at_ledger_end(checkpoint(customers))


def monthly_rfm(transactions: DataFrame) -> DataFrame:
    """Build a month-end RFM snapshot for each month that has transactions."""
    return _build_monthly_snapshots(_aggregate_monthly_activity(transactions)).select(
        "snapshot_month", "customer_id", *RFM
    )


def monthly_rfm_with_inactivity(transactions: DataFrame) -> DataFrame:
    """Label ``monthly_rfm`` snapshots with ``idle``: whether the customer was inactive in the following month.

    A snapshot is included only if the ledger extends to the last day of its following month.
    """
    monthly_activity = _aggregate_monthly_activity(transactions)
    label_month = add_months("snapshot_month", 1)
    snapshots = _build_monthly_snapshots(monthly_activity).filter(
        last_day(label_month)
        <= to_date(collect_timestamp_literal(monthly_activity, F.max("last_seen_at")))
    )
    is_idle = ~col("next_month").eqNullSafe(label_month)
    return snapshots.select(
        "snapshot_month", "customer_id", *RFM, is_idle.cast("int").alias("idle")
    )


def _aggregate_monthly_activity(transactions: DataFrame) -> DataFrame:
    return checkpoint(
        aggregate_activity(
            transactions.filter(col(TIME_COLUMN).isNotNull()),
            month_start(TIME_COLUMN).alias("month"),
        )
    )


def _build_monthly_snapshots(monthly_activity: DataFrame) -> DataFrame:
    """Compute running totals over each customer's few active months, forward-filled until the next active month."""
    month_ends = monthly_activity.groupBy(col("month").alias("snapshot_month")).agg(
        F.max("last_seen_at").alias("as_of")
    )
    calendar = month_ends.select(
        collect_list(struct("snapshot_month", "as_of"))
    ).scalar()
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    running_totals = _drop_null_customers(monthly_activity).withColumns(
        {
            "frequency": F.sum("frequency").over(customer_window),
            "monetary": F.sum("monetary").over(customer_window),
            "next_month": lead("month").over(customer_window),
        }
    )

    def is_effective_at(snapshot: Column) -> Column:
        is_superseded = coalesce(
            snapshot.snapshot_month >= col("next_month"), lit(False)
        )
        return (snapshot.snapshot_month >= col("month")) & ~is_superseded

    snapshots = running_totals.withColumn("calendar", calendar).select(
        "*", inline(F.filter("calendar", is_effective_at))
    )
    return with_recency(snapshots, col("as_of"))


def point_in_time_rfm(
    transactions: DataFrame, observations: DataFrame, time_column: str
) -> DataFrame:
    """Join each observation to its customer's RFM from transactions strictly before ``time_column``.

    ``observations`` should already be materialised. Those with no earlier transactions are dropped.

    Both inputs are unioned into one timeline per customer, with running totals distributed across tasks.
    This avoids a many-to-many join between a customer's observations and transactions.
    """
    events = _drop_null_customers(transactions).select(
        "customer_id", col(TIME_COLUMN).alias(time_column), "amount"
    )
    lookups = _drop_null_customers(observations).select(
        "customer_id", time_column, lit(True).alias("is_asked")
    )
    timeline = events.unionByName(lookups, allowMissingColumns=True).filter(
        col(time_column).isNotNull()
    )
    increments = timeline.groupBy("customer_id", time_column).agg(
        count_if(isnull("is_asked")).alias("frequency"),
        F.sum(number("amount")).alias("monetary"),
        F.max("is_asked").alias("is_asked"),
    )
    ordered = OrderedGroups.of(increments, ["customer_id"], time_column)
    history = ordered.with_highest_before(
        "last_seen_at", when(col("frequency") > 0, col(time_column))
    )
    prior_activity = history.running_totals("frequency", "monetary").filter(
        "is_asked AND frequency_before > 0"
    )
    totals = (col(f"{name}_before").alias(name) for name in ("frequency", "monetary"))
    features = with_recency(prior_activity, col(time_column)).select(
        "customer_id", time_column, "recency", *totals
    )
    return join_skew_safe(
        observations, checkpoint(features), ["customer_id", time_column]
    )


def extract_date_parts(transactions: DataFrame) -> DataFrame:
    """Extract the UTC hour, day, month and year of each distinct transaction."""
    return (
        transactions.select("transaction_id", "customer_id", TIME_COLUMN)
        .distinct()
        .select(
            "transaction_id",
            "customer_id",
            hour(TIME_COLUMN).alias("transaction_hour"),
            dayofmonth(TIME_COLUMN).alias("transaction_day"),
            month(TIME_COLUMN).alias("transaction_month"),
            year(TIME_COLUMN).alias("transaction_year"),
        )
    )


def loan_balances(transactions: DataFrame) -> DataFrame:
    """Compute loans, repayments and open balance per customer with loan activity, after deduplication."""
    is_loan = col("side") == "loan"
    borrowed = null_to_zero(F.sum(when(is_loan, -col("amount"))))
    repaid = null_to_zero(F.sum(when(~is_loan, col("amount"))))
    return (
        _drop_null_customers(transactions.filter(is_financial_service()))
        .select(
            "transaction_id",
            "customer_id",
            "amount",
            TIME_COLUMN,
            loan_transaction_type().alias("side"),
        )
        .filter(col("side").isNotNull())
        .distinct()
        .groupBy("customer_id")
        .agg(
            count_if(is_loan).alias("loans"),
            count_if(~is_loan).alias("repayments"),
            borrowed.alias("borrowed"),
            repaid.alias("repaid"),
            (borrowed - repaid).alias("open_balance"),
            F.max(when(is_loan, col(TIME_COLUMN))).alias("last_loan_at"),
        )
    )


def upsert_profiles(profiles: DataFrame, current_rfm: DataFrame) -> DataFrame:
    """Upsert current RFM into a customer table, leaving other columns and inactive customers unchanged."""
    existing = profiles.select(
        *(nan_to_null(field) for field in profiles.schema), lit(True).alias("_stored")
    )
    updates = current_rfm.select("customer_id", struct(*RFM).alias("_current"))
    is_active = col("_current").isNotNull()
    change_type = (
        when(~is_active, "kept").when(col("_stored"), "updated").otherwise("inserted")
    )
    return (
        existing.join(updates, "customer_id", "full")
        .withColumns(
            {
                name: when(is_active, col("_current")[name]).otherwise(col(name))
                for name in RFM
            }
        )
        .select(*map(quoted, profiles.columns), change_type.alias("change_type"))
    )


def get_affected_customers(changes: DataFrame) -> DataFrame:
    """Return the customers affected by ledger changes, with the net change in their transaction counts."""
    added = changes.select("customer_id", lit(1).alias("step"))
    removed = changes.select("previous.customer_id", lit(-1).alias("step"))
    return _aggregate_by_customer(
        added.unionByName(removed), {"added_transactions": F.sum("step")}
    )


def reaggregate(
    ledger: DataFrame, changes: DataFrame, affected_customers: DataFrame
) -> DataFrame:
    """Recompute ``customer_aggregates`` for the affected customers after applying ``changes``.

    Min and max can't be retracted incrementally, so these customers are reaggregated from their transactions.
    Customers with no remaining transactions get null statistics. If there are too many IDs to broadcast,
    the ledger is aggregated before the join so that its raw rows are never shuffled by customer.
    """
    ids = affected_customers.select("customer_id")
    updated_ledger = apply_changes(ledger, changes)
    transactions = (
        updated_ledger.join(broadcast(ids), "customer_id", "left_semi")
        if fits_broadcast(ids)
        else updated_ledger
    )
    return ids.join(customer_aggregates(transactions), "customer_id", "left")
