import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm import context_mixing, lm_scoring, unigram
from riskloom.llm.context_mixing import CONTEXTS
from riskloom.llm.texts import Ragged
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sort_by_id,
    documents,
    generate_text,
    split_words,
)
from tests.support import assert_rows

TRAINING_TEXTS = [generate_text(seed, 300) for seed in range(40)]


@pytest.fixture(scope="module")
def model(spark) -> context_mixing.LanguageModel:
    return lm_scoring.train(documents(spark, TRAINING_TEXTS))


def bits_per_byte(spark, model, texts: list) -> list[float]:
    return [
        row.bits_per_byte
        for row in sort_by_id(lm_scoring.score(documents(spark, texts), model))
    ]


def test_unigram_scores_match_reference_formula(spark, either_size):
    training_texts = [*TRAINING_TEXTS[:8], *EDGE_CASE_TEXTS, "long" * 20]
    eos_token = object()
    counts = Counter(
        token for text in training_texts for token in (*split_words(text), eos_token)
    )
    texts = [*training_texts, generate_text(99, 20_000), "never seen"]
    expected = []
    for doc_id, text in enumerate(texts):
        frequencies = [counts[token] for token in (*split_words(text), eos_token)]
        score = sum(
            math.log10((count + 0.1) / (counts.total() + 0.1 * (len(counts) + 1)))
            for count in frequencies
        )
        expected.append(
            (
                doc_id,
                len(frequencies),
                np.count_nonzero(frequencies),
                counts.total(),
                score,
            )
        )
    assert_rows(
        unigram.compute_unigram_scores(
            documents(spark, texts), documents(spark, training_texts), common_words=60
        ),
        expected,
    )


def test_held_out_text_needs_fewer_bits_than_scrambled_text(spark, model):
    held_out = generate_text(100, 300)
    # The same characters, deliberately scrambled for the test.
    scrambled = "".join(random.Random(0).sample(held_out, len(held_out)))
    held_out_bpb, scrambled_bpb = bits_per_byte(spark, model, [held_out, scrambled])
    entropy = (math.log2(3) + 3 * math.log2(12)) / (3 * 25 / 12 + 1)
    assert 0.97 * entropy < held_out_bpb < 1.15 * entropy
    assert scrambled_bpb > 2 * held_out_bpb


def test_trained_weights_outperform_initial_weights(spark, model):
    baseline_model = replace(model, parameters=context_mixing.init_parameters(CONTEXTS))
    assert bits_per_byte(spark, model, [generate_text(101, 500)]) < bits_per_byte(
        spark, baseline_model, [generate_text(101, 500)]
    )


def test_mixer_adapts_within_but_not_across_documents(spark, model):
    out_of_domain = "loam salt tank lion nest mind " * 8
    short_bpb, long_bpb, duplicate_bpb = bits_per_byte(
        spark, model, [out_of_domain, out_of_domain * 40, out_of_domain]
    )
    assert long_bpb < 0.8 * short_bpb
    assert duplicate_bpb == pytest.approx(short_bpb, rel=1e-6)


def test_next_byte_probabilities_sum_to_one(model):
    history = context_mixing.encode_events(
        Ragged.of_bytes(pa.array([b"kalo mine"])), CONTEXTS
    ).values[6]
    next_byte_events = (history & ~np.uint64(0xFF)) | np.arange(256, dtype=np.uint64)
    log_odds = model.terms(next_byte_events).sum(axis=0)[:-1]
    assert (1 / (1 + np.exp(-log_odds))).prod(axis=1).sum() == pytest.approx(
        1, abs=1e-4
    )


def test_model_is_independent_of_row_order_and_partitioning(spark, model, as_if_large):
    retrained_model = lm_scoring.train(
        documents(spark, TRAINING_TEXTS[::-1]).repartition(5)
    )
    assert np.array_equal(retrained_model.log_odds, model.log_odds)
    assert retrained_model.parameters == pytest.approx(model.parameters)


def test_untrained_model_scores_eight_bits_per_byte(spark):
    scores = sort_by_id(
        lm_scoring.score(
            documents(spark, EDGE_CASE_TEXTS), lm_scoring.train(documents(spark, []))
        )
    )
    byte_counts = [
        sum(len(word.encode()) + 1 for word in split_words(text)) + 1
        for text in EDGE_CASE_TEXTS
    ]
    assert [row.score for row in scores] == pytest.approx(
        [-n_bytes * math.log10(256) for n_bytes in byte_counts], abs=1e-3
    )
