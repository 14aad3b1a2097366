"""A small synthetic test dataset consisting mostly of edge-case values."""

import random
import shutil
from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path

from riskloom import schemas
from riskloom.settings import LOAN_NUMERIC_FIELDS
from riskloom.sources.data_folder import SCHEMAS
from tests.support import write_parquet

NAN = float("nan")
# DST transitions in the test session's time zone: one nonexistent local time and one ambiguous one.
SKIPPED_HOUR = datetime(2024, 3, 10, 2, 30)
REPEATED_HOUR = datetime(2023, 11, 5, 1, 30)
TIMESTAMPS = [
    REPEATED_HOUR,
    datetime(2023, 12, 31, 23, 59, 59, 999999),
    datetime(2024, 1, 1),
    SKIPPED_HOUR,
    SKIPPED_HOUR + timedelta(minutes=15),
    SKIPPED_HOUR + timedelta(hours=23),
    SKIPPED_HOUR + timedelta(days=30),
    SKIPPED_HOUR + timedelta(days=30, microseconds=1),
]
CUSTOMERS = [
    None,
    "",
    " ",
    "c1",
    "C1",
    "c1 ",
    "é",
    "é",
    "￮",
    "\U0001f381",
    *"abcdefghijklmnop",
]
AMOUNTS = [
    None,
    NAN,
    0.0,
    -0.0,
    0.1,
    0.1,
    12.5,
    -12.5,
    300.0,
    4100.0,
    -7000.0,
    250_000.0,
    3e9,
]
CATEGORIES = [
    None,
    "",
    "airtime",
    "Airtime",
    "tv",
    "￮",
    "\U0001f381",
    "it's ${x}\\",
    *["financial_services"] * 4,
]
CHANNELS = [None, "", "ChannelId_1", "ChannelId_3", "ChannelId_3 ", "NA"]
PROVIDERS = [None, "ProviderId_1", "ProviderId_10", "ProviderId_2"]

HEADER = "TransactionId,CustomerId,Amount,TransactionStartTime,FraudResult"
EXPORTS = {
    "a.csv": [
        HEADER,
        "t1,c1,5,2024-05-01T00:30:00+03:00,1",
        "t2,,NA,,0",
        "t3,moved,-1E3,2024-03-10T02:30:00Z,",
        "alone,someone else,1,,",
        'new,"a,""b""","+7.5",2024-02-29T23:59:59-05:30,"null"',
        "new,a,8,,0",
        "",
        HEADER,
        ",c1,1,,0",
        "t4,c1,1e999,,0",
        "t4,c1,1,2023-02-29T00:00:00Z,0",
        't4,c"1,1,,0',
        "t4,c1",
    ],
    "b.csv": [
        'Note,Amount,"CustomerId",TransactionStartTime,TransactionId',
        "x,6,c1,,t1",
        "x,9,z,,t3",
    ],
    "header only.csv": [HEADER],
    "no time.csv": ["TransactionId,CustomerId,Amount", "t5,c1,1", ""],
}

ITEM = '{"Recency": 4, "Frequency": 9, "Monetary": 120.5}'
REQUEST_BODIES = [
    None,
    "",
    ITEM,
    ITEM[:-3],
    ITEM + " and more",
    f"[{ITEM}]",
    '{"Recency": "170", "Frequency": 1, "Monetary": 0, "features": 3}',
    '{"Recency": true, "Frequency": 0.5, "monetary": 1}',
    '{"features": []}',
    f'{{"features": [{ITEM}, {ITEM}, {{"Recency": 1e2, "Frequency": "1.5", "Monetary": 1e30}}]}}',
    f'{{"features": [{ITEM}, null]}}',
    f'{{"features": [{ITEM}, {{"Recency": -1, "Frequency": null, "Monetary": "plenty"}}]}}',
]


def _build_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)

    def generate_rows(
        key_column: str, ids: Sequence, **choices: Sequence
    ) -> list[dict]:
        return [
            {
                key_column: row_id,
                **{name: rng.choice(values) for name, values in choices.items()},
            }
            for row_id in ids
        ]

    def add_duplicates(records: list[dict]) -> list[dict]:
        with_duplicates = records + records[:5] + records[:1] * (len(records) // 2)
        return rng.sample(with_duplicates, len(with_duplicates))

    transactions = generate_rows(
        "transaction_id",
        [f"t{i}" for i in range(120)],
        batch_id=[None, "", "b1", "b2"],
        customer_id=CUSTOMERS,
        country_code=[999, 1000],
        provider_id=PROVIDERS,
        product_id=[f"p{i}" for i in range(14)],
        product_category=CATEGORIES,
        channel_id=CHANNELS,
        amount=AMOUNTS,
        txn_value=AMOUNTS,
        transaction_start_time=[None, *TIMESTAMPS],
        pricing_strategy=[None, 2, 10, -1],
        fraud_result=[None, 0, 0, 1, 7],
    )
    transactions += [
        {
            "transaction_id": "alone",
            "customer_id": "no time or amount",
            "product_category": "only gaps",
        },
        {
            "transaction_id": "clock",
            "transaction_start_time": datetime(2024, 6, 1, 2, 45),
            "channel_id": "once",
        },
    ]
    profiles = generate_rows(
        "customer_id",
        [*CUSTOMERS[1:-4], *(f"gone{i}" for i in range(30))],
        recency=[None, NAN, 0.0, 0.0, 3.0, 45.0, 170.0],
        frequency=[None, 1.0, 2.0, 40.0],
        monetary=AMOUNTS,
        transaction_hour=[None, 0, 23],
        transaction_month=[5, 10],
        transaction_year=[None, 2023],
        channel_id=CHANNELS,
        product_category=CATEGORIES,
        pricing_strategy=[None, "2", "10"],
        risk_label=[None, 0, 0, 1, 1, 2],
        loan_amount=[None, NAN, 4000.0, 90_000.0],
    )
    profiles.append(
        {
            "customer_id": "new",
            "provider_id": "unseen",
            "channel_id": "unseen",
            "transaction_day": 9,
        }
    )
    requests = [
        (endpoint, body)
        for endpoint in ("/predict", "/predict/single")
        for body in REQUEST_BODIES
    ]
    return {
        "wallet_txns": add_duplicates(transactions),
        "txn_export_lines": [
            {"file_name": name, "line_no": line_no, "line_text": text}
            for name, lines in EXPORTS.items()
            for line_no, text in enumerate(lines, start=1)
        ]
        + [{"file_name": "headless.csv", "line_no": 2, "line_text": "t6,c1,1,,0"}],
        "customer_profiles": profiles,
        "score_requests": add_duplicates(
            [
                {
                    "request_id": request_id,
                    "received_at": SKIPPED_HOUR,
                    "endpoint": endpoint,
                    "body": body,
                }
                for request_id, (endpoint, body) in enumerate(requests)
            ]
        ),
        "loan_requests": add_duplicates(
            generate_rows(
                "request_id",
                range(60),
                received_at=TIMESTAMPS[:3],
                customer_id=CUSTOMERS[:8],
                total_transactions=[None, -1, 3, 9, 40, 10**12],
                **dict.fromkeys(LOAN_NUMERIC_FIELDS[1:], AMOUNTS),
            )
        ),
        "prediction_log": add_duplicates(
            generate_rows(
                "prediction_id",
                range(150),
                served_at=TIMESTAMPS,
                model_name=[None, "forest", "forest"],
                model_version=[None, "1", "1"],
                status_code=[200, 200, 503],
                latency_ms=[None, 0, 7, 90, 2**31 - 1],
                risk_probability=[None, NAN, *(step / 16 for step in range(17))],
            )
        ),
        "outcome_feedback": add_duplicates(
            generate_rows(
                "feedback_id",
                range(300),
                prediction_id=[None, *range(160)],
                reported_at=TIMESTAMPS,
                outcome=[None, -1, 0, 0, 1],
            )
        ),
        "run_log": generate_rows(
            "entry_id",
            range(150),
            run_id=[f"run{i}" for i in range(12)],
            logged_at=TIMESTAMPS[:3],
            kind=["param", "metric"],
            entry_key=[
                "lr_roc_auc",
                "rf_roc_auc",
                "class_0_count",
                "class_1_count",
                "LR_ROC_AUC",
            ],
            entry_value=[None, NAN, 0.0, 0.75, 0.75, 0.91237, 0.5],
        ),
    }


def write_edge_case_data(
    output_dir: Path, registry_dir: str, empty: bool = False
) -> str:
    """Write the edge-case tables (with no rows if ``empty``) and copy the models from an existing registry."""
    for name, records in _build_edge_case_tables().items():
        write_parquet(
            output_dir / f"{name}.parquet",
            [] if empty else records,
            SCHEMAS.get(name, schemas.RUN_LOG),
        )
    for name in ("saved_models.parquet", "forest_trees.parquet"):
        shutil.copyfile(Path(registry_dir) / name, output_dir / name)
    return str(output_dir)
