import os
import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm import bwt, repeats
from riskloom.llm.texts import Ragged
from tests.llm.corpus import EDGE_CASE_TEXTS, sort_by_id, documents, generate_text

SHORT_BYTE_STRINGS = st.lists(st.sampled_from([0, 97, 255]), max_size=14).map(bytes)


@settings(deadline=None, max_examples=60)
@given(
    st.lists(SHORT_BYTE_STRINGS, min_size=1, max_size=6),
    st.sampled_from([3, 300]),
    st.integers(1, 40),
)
def test_suffix_index_matches_sorted_suffixes(
    tmp_path_factory, strings, max_lcp, block_entries
):
    work_dir = tmp_path_factory.mktemp("passes")
    index = bwt.build_suffix_index(
        Ragged.of_bytes(pa.array(strings)), max_lcp, str(work_dir), block_entries
    )
    suffixes = [b""] * len(index.bwt)
    for rank, (text, start) in zip(
        index.ranks, [(text, start) for text in strings for start in range(len(text))]
    ):
        suffixes[rank] = text[start:]
        assert index.bwt[rank] == (text[start - 1] if start else -1)
    assert suffixes == sorted(
        text[start:] for text in strings for start in range(len(text) + 1)
    )
    expected_lcp = [
        min(max_lcp, len(os.path.commonprefix(pair)))
        for pair in zip(suffixes, suffixes[1:])
    ]
    assert index.lcp.tolist() == [0, *expected_lcp]
    assert not list(work_dir.iterdir())


def assert_equals_brute_force(spark, texts: list, window_size: int, **options) -> list:
    encoded_texts = [(text or "").encode() for text in texts]
    counts = Counter(
        text[i : i + window_size]
        for text in encoded_texts
        for i in range(len(text) - window_size + 1)
    )
    rows = sort_by_id(
        repeats.remove_repeats(documents(spark, texts), window_size, **options)
    )
    for row, text in zip(rows, encoded_texts, strict=True):
        starts = [
            i
            for i in range(len(text) - window_size + 1)
            if counts[text[i : i + window_size]] > 1
        ]
        removed_offsets = {
            offset for start in starts for offset in range(start, start + window_size)
        }
        assert [offset for span in row.spans for offset in range(*span)] == sorted(
            removed_offsets
        )
        assert all(
            left.stop < right.start for left, right in zip(row.spans, row.spans[1:])
        )
        assert (row.n_bytes, row.kept) == (
            len(text),
            bytes(byte for i, byte in enumerate(text) if i not in removed_offsets),
        )
    return rows


def test_removes_repeated_passages_of_at_least_200_bytes(spark, either_size):
    first, second, third = (
        generate_text(seed, 60).replace("é", "e") for seed in range(3)
    )
    texts = [
        *(f"{delimiter}{first[:200]}{delimiter}" for delimiter in "12"),
        *(f"{delimiter}{second[:199]}{delimiter}" for delimiter in "12"),
        third[:150],
        third[150:300],
        third[:300],
        "x" * 200,
        "y" * 201,
        "é"
        + generate_text(4, 50)
        + "é"
        + generate_text(5, 9)
        + "©"
        + generate_text(4, 50)
        + "è",
        generate_text(6, 3000) + generate_text(7, 4) * 9 + generate_text(8, 50),
        generate_text(6, 3000).replace("kaka", "KAKA"),
        *[generate_text(9, 90)] * 20,
        *EDGE_CASE_TEXTS,
    ]
    rows = assert_equals_brute_force(spark, texts, 200)
    assert [row.spans for row in rows[:9]] == [[(1, 201)]] * 2 + [[]] * 6 + [[(0, 201)]]


@pytest.mark.parametrize("crowded_anchor", [2, 10_000])
def test_matches_brute_force_on_binary_alphabet_and_periodic_texts(
    spark, monkeypatch, crowded_anchor
):
    monkeypatch.setattr(repeats, "COLLECTION_BYTES", 800)
    rng = random.Random(1)
    texts = ["".join(rng.choices("ab", k=size)) for size in range(0, 120, 3)]
    texts += [
        f"{generate_text(period, 3)}{(generate_text(period + 20, 5)[:period] * 13)[: 12 + period]}!"
        for period in range(1, 13)
    ]
    assert_equals_brute_force(spark, texts, 12, crowded_anchor=crowded_anchor)


@pytest.mark.parametrize("size", [1, 9])
def test_distinguishes_windows_differing_only_in_anchor_or_anchor_offset(spark, size):
    rng = random.Random(2)
    assert_equals_brute_force(
        spark, ["".join(rng.choices("abc", k=10)) for _ in range(2000)] + ["z"], size
    )


def test_exact_duplicate_detection_uses_suffix_index(spark, monkeypatch):
    original_search = repeats._search
    monkeypatch.setattr(
        repeats,
        "_search",
        lambda segments_df, size: original_search(segments_df.filter("false"), size),
    )
    assert [
        row.spans
        for row in sort_by_id(
            repeats.remove_repeats(documents(spark, [generate_text(1, 90)] * 3))
        )
    ] == [[]] * 3
