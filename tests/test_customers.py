"""Test customer features against hand-computed results on small transaction datasets."""

import math
from datetime import date, datetime

import pytest

from riskloom import schemas, settings
from riskloom.jobs import customers as jobs
from riskloom.operators import customers
from riskloom.runtime import create_local_dataframe
from riskloom.sources.readers import read_transactions
from riskloom.sources.tables import Table
from tests.support import assert_rows, create_df, write_parquet


def make_transaction(
    txn_no: int,
    customer_id: str | None,
    amount: float | None,
    time: datetime | None,
    **extra_fields,
) -> dict:
    value = None if amount is None else abs(amount)
    base_fields = {
        "customer_id": customer_id,
        "amount": amount,
        "txn_value": value,
        "transaction_start_time": time,
    }
    return {"transaction_id": f"t{txn_no}", **base_fields, **extra_fields}


TRANSACTIONS = [
    make_transaction(
        1,
        "ann",
        900.0,
        datetime(2024, 1, 30, 10),
        pricing_strategy=4,
        channel_id="ChannelId_3",
    ),
    make_transaction(
        2,
        "ann",
        -300.0,
        datetime(2024, 3, 1, 23),
        pricing_strategy=2,
        product_category="tv",
    ),
    make_transaction(3, "bo", 50.0, datetime(2024, 1, 2, 12), fraud_result=1),
    make_transaction(4, "cy", float("nan"), None),
    make_transaction(5, None, 7.0, datetime(2024, 3, 2, 22)),
]


@pytest.fixture
def ledger(spark):
    return create_local_dataframe(spark, TRANSACTIONS, schemas.TRANSACTIONS)


def test_recency_counts_whole_days_to_latest_transaction_including_null_customers(
    ledger,
):
    assert_rows(
        customers.rfm(ledger),
        [("ann", 0, 2, 600.0), ("bo", 60, 1, 50.0), ("cy", None, 1, 0.0)],
    )


def test_undefined_aggregates_default_to_zero(ledger):
    expected = [
        ("ann", 2, 600.0, 300.0, 600 * math.sqrt(2), -300.0, 900.0, 1200.0, 600.0),
        ("bo", 1, 50.0, 50.0, 0.0, 50.0, 50.0, 50.0, 50.0),
        ("cy", 1, *[0.0] * 7),
    ]
    assert_rows(customers.customer_aggregates(ledger), expected)


def test_wide_features_have_fixed_schema(ledger):
    features_df = customers.wide_features(ledger)
    ann_row = features_df.filter("customer_id = 'ann'").first()
    assert features_df.columns == ["customer_id", *settings.WIDE_FEATURES]
    assert (len(settings.WIDE_FEATURES), len(settings.AMOUNT_FEATURES)) == (26, 23)
    assert ann_row["transaction_hour_mean"] == 16.5
    nonzero_features = {name for name in settings.COUNT_FEATURES if ann_row[name]}
    assert nonzero_features == {
        "channel_3_sum",
        "category_tv_sum",
        "pricing_2_sum",
        "pricing_4_sum",
    }


def test_pricing_strategy_mode_breaks_ties_by_smallest_value(ledger):
    mode_df = customers.rfm_with_pricing(ledger).select(
        "customer_id", "pricing_strategy"
    )
    assert_rows(mode_df, [("ann", 2), ("bo", None), ("cy", None)])


def test_missing_timestamp_column_returns_input_unchanged(spark):
    no_timestamp_df = create_df(
        spark, [("ann", 1.0)], "customer_id string, amount double"
    )
    with pytest.warns(UserWarning, match="transaction_start_time"):
        assert customers.rfm_with_pricing(no_timestamp_df) is no_timestamp_df


def test_csv_columns_are_mapped_by_header_name(spark, tmp_path):
    path = tmp_path / "ledger.csv"
    path.write_text(
        "Amount,Extra,TransactionStartTime,CustomerId,TransactionId\n"
        '5,x,2024-01-01T03:00:00+03:00,"a,""b""",T1\n'
        "NA,y,,c,T2\n"
        "6,z,2024-03-10 02:30:00.25,c,T3\n"
    )
    transactions_df = read_transactions(spark, str(path))
    assert transactions_df.columns == [
        "transaction_id",
        "customer_id",
        "amount",
        "transaction_start_time",
    ]
    assert all(
        field == schemas.TRANSACTIONS[field.name] for field in transactions_df.schema
    )
    assert_rows(
        transactions_df,
        [
            ("T1", 'a,"b"', 5.0, datetime(2024, 1, 1)),
            ("T2", "c", None, None),
            ("T3", "c", 6.0, datetime(2024, 3, 10, 2, 30, 0, 250_000)),
        ],
    )


def test_unparseable_csv_value_raises(spark, tmp_path):
    (tmp_path / "ledger.csv").write_text(
        "TransactionId,TransactionStartTime\nT1,soon\n"
    )
    with pytest.raises(Exception, match="Unreadable TransactionStartTime: soon"):
        read_transactions(spark, str(tmp_path)).collect()


def test_csv_without_transaction_id_column_is_rejected(spark, tmp_path):
    (tmp_path / "other.csv").write_text("Name,Amount\nx,1\n")
    with pytest.raises(ValueError, match="no column TransactionId"):
        read_transactions(spark, str(tmp_path))


def test_missing_input_fails_before_writing_output(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere.parquet"):
        jobs.build_aggregates(
            spark, str(tmp_path / "nowhere.parquet"), str(tmp_path / "out")
        )
    assert not (tmp_path / "out").exists()


def test_rebuild_overwrites_previous_table(spark, tmp_path):
    for name, records in (("all", TRANSACTIONS), ("few", TRANSACTIONS[2:3])):
        path = write_parquet(
            tmp_path / f"{name}.parquet", records, schemas.TRANSACTIONS
        )
        jobs.build_aggregates(spark, path, str(tmp_path / "out"))
    assert_rows(
        Table(spark, str(tmp_path / "out")).read().select("customer_id"), [("bo",)]
    )


def test_backfill_overwrites_only_requested_month(spark, tmp_path):
    output_path = str(tmp_path / "snapshots")
    jobs.backfill_rfm(
        spark,
        write_parquet(tmp_path / "first.parquet", TRANSACTIONS, schemas.TRANSACTIONS),
        output_path,
    )
    ann_only_path = write_parquet(
        tmp_path / "second.parquet", TRANSACTIONS[:2], schemas.TRANSACTIONS
    )
    january = date(2024, 1, 1)
    march = date(2024, 3, 1)
    assert_rows(
        jobs.backfill_rfm(spark, ann_only_path, output_path, month="2024-01"),
        [
            (january, "ann", 0, 1, 900.0),
            (march, "ann", 0, 2, 600.0),
            (march, "bo", 60, 1, 50.0),
        ],
    )


def test_profile_refresh_preserves_other_columns_and_is_idempotent(spark, tmp_path):
    existing_profiles = [
        {"customer_id": "cy", "recency": 9.0, "channel_id": "kiosk", "risk_label": 1},
        {"customer_id": "idle", "recency": 99.0, "monetary": float("nan")},
    ]
    paths = (
        write_parquet(
            tmp_path / "ledger.parquet", TRANSACTIONS[3:], schemas.TRANSACTIONS
        ),
        write_parquet(
            tmp_path / "profiles.parquet", existing_profiles, schemas.PROFILES
        ),
        str(tmp_path / "out"),
    )
    for _ in range(2):
        assert_rows(
            jobs.refresh_profiles(spark, *paths).select(
                "customer_id", *settings.RFM, "channel_id", "risk_label"
            ),
            [
                ("cy", None, 1.0, 0.0, "kiosk", 1),
                ("idle", 99.0, None, None, None, None),
            ],
        )
