import random

from riskloom.llm import decontamination
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sort_by_id,
    documents,
    generate_text,
    split_words,
)
from tests.support import create_df

BENCHMARK_ITEM_SCHEMA = "item_id long, text string"
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def compute_expected_hits(
    text: str | None, items: list[tuple]
) -> tuple[int, list[int], list[int]]:
    words = split_words(text, WORD_PATTERN)
    hit_positions = set()
    matched_item_ids = set()
    for item_id, item_text in items:
        item_words = split_words(item_text, WORD_PATTERN)
        ngram_size = min(len(item_words), 10)
        ngrams = (
            {
                tuple(item_words[i : i + ngram_size])
                for i in range(len(item_words) - ngram_size + 1)
            }
            if item_words
            else set()
        )
        for start in range(len(words)):
            if tuple(words[start : start + ngram_size]) in ngrams:
                hit_positions.update(range(start, start + ngram_size))
                matched_item_ids.add(item_id)
    return len(words), sorted(hit_positions), sorted(matched_item_ids - {None})


def assert_equals_brute_force(spark, texts: list, items: list[tuple]) -> list:
    rows = sort_by_id(
        decontamination.detect_contamination(
            documents(spark, texts), create_df(spark, items, BENCHMARK_ITEM_SCHEMA)
        )
    )
    hits = [
        [position for span in row.spans for position in range(*span)] for row in rows
    ]
    assert [
        (row.n_words, positions, row.item_ids) for row, positions in zip(rows, hits)
    ] == [compute_expected_hits(t, items) for t in texts]
    assert [row.n_hit for row in rows] == list(map(len, hits))
    return rows


def test_detects_all_ngram_matches_and_ignores_shorter_overlaps(spark, either_size):
    item_words = generate_text(1, 40).split()
    overlapping_texts = [
        f"{generate_text(start, 7)} {', '.join(item_words[start : start + length])}! {generate_text(start + 50, 5)}"
        for length in (9, 10)
        for start in range(2, 31)
    ]
    items = [
        (1, " ".join(item_words)),
        (1, " ".join(item_words)),
        (2, "TWO; words"),
        (3, None),
        (4, "?!"),
        (None, "one"),
    ]
    texts = [
        *overlapping_texts,
        *EDGE_CASE_TEXTS,
        " ".join(item_words[:5]),
        " ".join(item_words[5:10]),
        f"{generate_text(3, 20_000)} {' '.join(item_words)}",
    ]
    rows = assert_equals_brute_force(spark, texts, items)
    assert [row.n_hit for row in rows[: len(overlapping_texts)]] == [0] * 29 + [10] * 29
    assert rows[-1].spans == [(20_000, 20_040)]


def test_handles_ties_and_overlaps_with_two_word_vocabulary(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "FILTER_BITS", 64)
    rng = random.Random(0)
    texts = [" ".join(rng.choices("ab", k=size)) for size in range(0, 200, 5)] + [
        "a " * 100
    ]
    items = [(size, " ".join(rng.choices("ab", k=size))) for size in range(6, 16)] + [
        (99, "a " * 12)
    ]
    assert_equals_brute_force(spark, texts, items)


def test_empty_benchmark_produces_no_hits(spark):
    assert_equals_brute_force(spark, [generate_text(1, 30)], [])
