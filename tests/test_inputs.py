"""Tests for inputs with missing columns, extra columns or malformed lines. Malformed lines are synthetic."""

import json

import pytest

from riskloom import schemas
from riskloom.jobs import customers, evaluation, fitting, scoring
from riskloom.models.learners import ForestSettings
from riskloom.sources.data_folder import get_table_path, read
from riskloom.sources.readers import read_table
from riskloom.sources.tables import Table
from riskloom.streaming import ledger, requests
from tests.support import QUERIES, assert_rows

ITEM = json.dumps({"Recency": 1, "Frequency": 2, "Monetary": 3})
MALFORMED_JSON_LINES = [
    '{"request_id": 7, "endpoint": "/predict/sin',
    "not json at all",
]


def write_modified_table(
    spark, data_dir: str, table: str, output_dir, transform
) -> str:
    transform(read(spark, data_dir, table)).write.parquet(
        get_table_path(str(output_dir), table)
    )
    return get_table_path(str(output_dir), table)


def test_ledger_without_timestamp_column_is_returned_unchanged_with_warning(
    spark, tiny, tmp_path
):
    path = write_modified_table(
        spark,
        tiny,
        "wallet_txns",
        tmp_path,
        lambda df: df.selectExpr("1 AS x", "customer_id"),
    )
    with pytest.warns(UserWarning, match="transaction_start_time"):
        assert_rows(
            QUERIES["rfm_with_pricing_strategy"](spark, str(tmp_path)),
            spark.read.parquet(path),
        )


def test_jobs_fail_before_writing_when_amount_column_is_missing(spark, tiny, tmp_path):
    path = write_modified_table(
        spark, tiny, "wallet_txns", tmp_path, lambda df: df.drop("amount")
    )
    output_dir = tmp_path / "out"
    outcome_paths = get_table_path(tiny, "prediction_log"), get_table_path(
        tiny, "outcome_feedback"
    )
    for job, input_paths in {
        customers.build_aggregates: (),
        customers.publish_customers: (),
        scoring.find_risk_drivers: (tiny,),
        evaluation.backtest_models: (tiny,),
        evaluation.validate_labels: (*outcome_paths, tiny),
        evaluation.learn_from_outcomes: outcome_paths,
        ledger.stream_rfm: (),
    }.items():
        with pytest.raises(
            ValueError, match="wallet_txns.parquet has no column amount"
        ):
            job(spark, path, *input_paths, str(output_dir))
    assert not output_dir.exists()


@pytest.mark.parametrize(
    ("name", "content"),
    [
        ("l.csv", "TransactionId,CustomerId,Value\nt,c,1\n"),
        ("l.jsonl", '{"customer_id": "c", "txn_value": 1}\n'),
    ],
)
def test_csv_and_jsonl_ledgers_without_amount_column_are_rejected(
    spark, tmp_path, name, content
):
    (tmp_path / name).write_text(content)
    with pytest.raises(ValueError, match="has no column [Aa]mount"):
        customers.build_aggregates(spark, str(tmp_path / name), str(tmp_path / "out"))


def test_csv_column_types_are_resolved_by_header_name(spark, tmp_path):
    (tmp_path / "profiles.csv").write_text("note,recency,customer_id\nvip,4,007\n")
    assert_rows(read_table(spark, str(tmp_path), schemas.PROFILES), [(4.0, "007")])


def test_fit_loan_amount_supports_custom_target_column(spark, tiny, tmp_path):
    select_exprs = ["*", "70 AS limit"]
    profiles_path = write_modified_table(
        spark,
        tiny,
        "customer_profiles",
        tmp_path,
        lambda df: df.selectExpr(select_exprs),
    )
    job_args = (
        spark,
        get_table_path(tiny, "wallet_txns"),
        profiles_path,
        str(tmp_path / "out"),
    )
    scores_df = fitting.fit_loan_amount(*job_args, "limit", ForestSettings(trees=2))
    assert_rows(
        scores_df.select("limit", "predicted_amount").distinct(), [(70.0, 70.0)]
    )
    with pytest.raises(ValueError, match="no column ceiling"):
        fitting.fit_loan_amount(*job_args, "ceiling")


def test_extra_profile_column_is_preserved_across_refreshes(spark, tiny, tmp_path):
    select_exprs = ["*", "concat('about ', customer_id) AS current"]
    profiles_path = write_modified_table(
        spark,
        tiny,
        "customer_profiles",
        tmp_path,
        lambda df: df.selectExpr(select_exprs),
    )
    for _ in range(2):
        refreshed_df = customers.refresh_profiles(
            spark,
            get_table_path(tiny, "wallet_txns"),
            profiles_path,
            str(tmp_path / "out"),
        )
        assert refreshed_df.columns == [
            *schemas.PROFILES.names,
            "current",
            "change_type",
        ]
        extra_column_dfs = (
            df.select("customer_id", "current").dropna()
            for df in (refreshed_df, spark.read.parquet(profiles_path))
        )
        assert_rows(*extra_column_dfs)


def test_malformed_json_is_quarantined_without_failing_stream(spark, tiny, tmp_path):
    input_dir, batch_dir, stream_dir = (
        tmp_path / name for name in ("inbox", "batch", "stream")
    )
    input_dir.mkdir()
    for request_id in (1, 2):
        request = {
            "request_id": request_id,
            "endpoint": "/predict/single",
            "body": ITEM,
        }
        (input_dir / f"{request_id}.jsonl").write_text(
            "\n".join([*MALFORMED_JSON_LINES, json.dumps(request)])
        )
        predictions_df = requests.stream_answers(
            spark, str(input_dir), tiny, str(stream_dir)
        )
    assert_rows(predictions_df.select("request_id"), [(1,), (2,)])
    assert_rows(
        scoring.answer_requests(spark, str(input_dir), tiny, str(batch_dir)),
        predictions_df,
    )
    for table_path in (batch_dir, stream_dir / "predictions"):
        assert_rows(
            Table(spark, str(table_path)).quarantine().select("unreadable_line"),
            zip(MALFORMED_JSON_LINES),
        )
    responses_df = scoring.promote_and_respond(
        spark, tiny, str(input_dir), str(tmp_path / "served")
    )
    assert_rows(
        responses_df.filter("status_code = 422").select("unreadable_line"),
        zip(MALFORMED_JSON_LINES),
    )

    requests.stream_loan_decisions(spark, str(input_dir), tiny, str(tmp_path / "loans"))
    rejected_df = Table(spark, str(tmp_path / "loans/quarantine")).read()
    assert_rows(
        rejected_df.select("unreadable_line").dropna(), zip(MALFORMED_JSON_LINES)
    )
