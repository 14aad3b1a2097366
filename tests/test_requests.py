"""Test request validation against Python's JSON parser. All bodies, including corrupted ones, are synthetic."""

import json
import math
import random

from riskloom import schemas
from riskloom.operators import requests
from riskloom.runtime import create_local_dataframe

ITEM = '{"Recency": 4, "Frequency": 9, "Monetary": 120.5}'
VALUES = [
    *(
        "0",
        "1",
        "2.5",
        "-0.0",
        "-1",
        "0.999",
        "1e2",
        "1E+400",
        "12345678901234567890123456789",
        "0.30000000000000004",
    ),
    *(
        '"3"',
        '"1e1"',
        '"\\u0037"',
        '" 3"',
        '"+3"',
        '"03"',
        '"3\\n"',
        '""',
        '"NaN"',
        '"Infinity"',
        '"null"',
        '"3d"',
    ),
    *("null", "true", "[1]", '{"Recency": 1}', "NaN", "-Infinity", "01", "'1'", ".5"),
]
BODY_TEMPLATES = [
    *(
        "@",
        " @\n",
        "[@]",
        "@ x",
        "@@",
        "@,@",
        "@]",
        "@,",
        '@,{"_seal":1}',
        '"@"',
        "null",
        "1",
        '""',
        "{}",
        "/**/@",
    ),
    *(
        '{"features":[@]}',
        '{"features":[@,@,@]}',
        '{"features":@}',
        '{"Features":[@]}',
        '{"features":[@]}}',
    ),
    *(
        '{"features":[@,1]}',
        '{"features":[1,@]}',
        '{"features":[@,null]}',
        '{"features":[@,""]}',
        '{"features":[[@]]}',
    ),
    *(
        '{"features":[@,]}',
        '{"features":[1,{"features":[@]}]}',
        '{"features":"[]"}',
        '{"features":null}',
    ),
    *(
        '{"x":{"features":1},"features":[@],"_seal":[]}',
        '{"features":[],"features":[@]}',
        '[{"features":[@]}]',
    ),
    *(
        '{"features":[@,[]]}',
        '{"features":[@,{}]}',
        '{"features":[@,"x",@]}',
        '{"features":[@,true]}',
    ),
]


def parse_strict_json(text: str):
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant, parse_int=float)
    except ValueError:
        return None


def to_finite_float(value) -> float | None:
    if isinstance(value, str) and value == value.strip():
        value = parse_strict_json(value)
    return value if isinstance(value, float) and math.isfinite(value) else None


def compute_expected_validation(
    endpoint: str, body: str | None
) -> tuple[list | None, list | None]:
    """Return (items, None) for a valid request, or (None, violations) for an invalid one."""
    payload = parse_strict_json(body or "")
    items = None
    if isinstance(payload, dict):
        items = [payload] if endpoint == "/predict/single" else payload.get("features")
    if not (
        isinstance(items, list)
        and items
        and all(isinstance(item, dict) for item in items)
    ):
        return None, [(-1, "body", "bad_body")]
    violations = []
    for item_index, item in enumerate(items):
        for key, min_value in (("Recency", 0), ("Frequency", 1), ("Monetary", 0)):
            value = to_finite_float(item.get(key))
            if value is None:
                violations.append(
                    (
                        item_index,
                        key,
                        "missing" if item.get(key) is None else "not_number",
                    )
                )
            elif value < min_value:
                violations.append((item_index, key, "too_small"))
    if violations:
        return None, violations
    return [
        tuple(
            to_finite_float(item[key]) for key in ("Recency", "Frequency", "Monetary")
        )
        for item in items
    ], None


def assert_validation_matches_expected(spark, bodies: list[str | None]) -> None:
    cases = [
        (endpoint, body)
        for body in bodies
        for endpoint in ("/predict/single", "/predict")
    ]
    records = [
        {"request_id": i, "endpoint": endpoint, "body": body}
        for i, (endpoint, body) in enumerate(cases)
    ]
    validated_df = requests.validate_score_payloads(
        create_local_dataframe(spark, records, schemas.SCORE_REQUESTS)
    )
    results = validated_df.select(
        "request_id", "items", "rejection.violations"
    ).collect()
    assert len(results) == len(cases)
    for request_id, *actual in results:
        assert tuple(actual) == compute_expected_validation(*cases[request_id]), cases[
            request_id
        ]


def test_validates_body_structure(spark):
    assert_validation_matches_expected(
        spark, [None, "", *(template.replace("@", ITEM) for template in BODY_TEMPLATES)]
    )


def test_validates_field_values(spark):
    items = [
        ITEM.replace(original, value)
        for original in ("4", "9", "120.5")
        for value in VALUES
    ]
    items.append('{"Recency": -1, ' + ITEM[1:])
    assert_validation_matches_expected(
        spark, [*items, *(f'{{"features": [{ITEM}, {item}]}}' for item in items)]
    )


def test_validates_fuzzed_bodies(spark):
    rng = random.Random(3)

    def mutate(body: str) -> str:
        offset = rng.randrange(len(body) + 1)
        return (
            body[:offset]
            + rng.choice(["", *'{}[],:"-.e0 \\'])
            + body[offset + rng.choice([0, 1, 1, 5]) :]
        )

    bodies = [
        mutate(rng.choice(BODY_TEMPLATES).replace("@", ITEM)) for _ in range(2000)
    ]
    assert_validation_matches_expected(
        spark,
        bodies + [mutate(f'{{"features": [{ITEM}, {ITEM}]}}') for _ in range(1000)],
    )


def test_validates_every_item_in_large_batch(spark):
    items_json = ", ".join([ITEM] * 5000)
    assert_validation_matches_expected(
        spark,
        [f'{{"features": [{items_json}]}}', f'{{"features": [{items_json}, {{}}]}}'],
    )
