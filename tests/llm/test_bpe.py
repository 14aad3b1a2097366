import random

import pytest
import tiktoken

from riskloom.llm import bpe
from tests.llm.corpus import EDGE_CASE_TEXTS, sort_by_id, documents, generate_text
from tests.support import create_df

EDGE_CASE_FRAGMENTS = [
    "'ll",
    "'s",
    "'",
    " ",
    "  ",
    "\n",
    " \n",
    "\u00a0",
    "a",
    "The",
    "12",
    "!?",
    "é",
    "東",
    "😀",
]


@pytest.fixture(scope="module")
def vocabulary() -> bpe.Vocabulary:
    return bpe.Vocabulary.load()


def assert_matches_unchunked_encoding(
    spark, vocabulary: bpe.Vocabulary, texts: list, **chunk_options
) -> None:
    reference_encoder = tiktoken.Encoding(
        "whole",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    rows = sort_by_id(
        bpe.encode(
            documents(spark, texts), vocabulary, round_trip=True, **chunk_options
        )
    )
    assert [row.token_ids for row in rows] == [
        reference_encoder.encode_ordinary(text or "") for text in texts
    ]
    assert [row.decoded for row in rows] == [(text or "").encode() for text in texts]


def test_long_and_edge_case_texts_round_trip(spark, vocabulary):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 30_000),
        "東京" * 4000,
        generate_text(2, 2000) + "z" * 3000 + generate_text(3, 5000),
    ]
    assert_matches_unchunked_encoding(spark, vocabulary, texts)


def test_small_chunks_merge_correctly_at_any_boundary(spark, vocabulary, either_size):
    rng = random.Random(0)
    texts = ["".join(rng.choices(EDGE_CASE_FRAGMENTS, k=size)) for size in range(300)]
    assert_matches_unchunked_encoding(
        spark, vocabulary, texts, chunk_chars=23, overlap_chars=19
    )


def test_encodes_correctly_when_chunks_never_resynchronise(spark, vocabulary):
    three_digit_vocabulary = bpe.Vocabulary(vocabulary.ranks, r"\p{N}{1,3}|\P{N}+")
    digits = "".join(random.Random(1).choices("0123456789", k=400))
    texts = [f"{'x' * prefix_length}{digits} and words" for prefix_length in range(4)]
    assert_matches_unchunked_encoding(
        spark, three_digit_vocabulary, texts, chunk_chars=30, overlap_chars=20
    )


def test_encodes_very_long_newline_run(vocabulary):
    double_newline_id, newline_id, letter_id = (
        vocabulary.ranks[token] for token in (b"\n\n", b"\n", b"a")
    )
    assert vocabulary.ids("\n" * 1_200_001 + "a").tolist() == [
        double_newline_id
    ] * 600_000 + [newline_id, letter_id]


def test_decoding_concatenates_raw_bytes(spark, vocabulary):
    lead_byte_id = vocabulary.ranks[b"\xc3"]
    token_id_lists = [
        [lead_byte_id],
        [lead_byte_id, vocabulary.ranks[b"\xa9"]],
        [],
        None,
        [lead_byte_id, 10**6],
        [-1],
        [None],
    ]
    rows = sort_by_id(
        bpe.decode(
            create_df(
                spark, enumerate(token_id_lists), "doc_id long, token_ids array<int>"
            ),
            vocabulary,
        )
    )
    assert [row.decoded for row in rows] == [
        b"\xc3",
        "é".encode(),
        b"",
        None,
        None,
        None,
        None,
    ]
