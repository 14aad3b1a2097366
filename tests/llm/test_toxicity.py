import random

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm import gru, queries, toxicity
from riskloom.llm.texts import Ragged
from riskloom.llm.toxicity_model import STRIDE_WORDS, WINDOW_WORDS, Windows
from tests.llm.corpus import EDGE_CASE_TEXTS, sort_by_id, documents, generate_text
from tests.support import create_df, compute_pairwise_auc

LABEL_SCHEMA = "doc_id long, toxic int"
# Nonsense words used as placeholders for real insults.
INSULTS = ["grobnik", "grobnat", "grobnux", "snarfle", "snarfog"]


def generate_toxic_text(seed: int) -> str:
    rng = random.Random(seed)
    words = generate_text(seed, 150).split()
    for _ in range(3):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    parameters = {
        name: rng.normal(size=values.shape)
        for name, values in gru.init_parameters(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    labels = np.array([0, 1, 1, 0])
    mask = np.arange(5)[:, None] < np.array([5, 3, 1, 4])

    def compute_loss() -> float:
        logits = gru.compute_logits(parameters, inputs, mask)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    param_grads, input_grads = gru.compute_gradients(parameters, inputs, mask, labels)
    for values, gradient in [
        (inputs, input_grads),
        *((parameters[name], param_grads[name]) for name in parameters),
    ]:
        for index in np.ndindex(values.shape):
            base_loss = compute_loss()
            values[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )


def test_windows_overlap_and_cover_every_word():
    sizes = [0, 1, WINDOW_WORDS, WINDOW_WORDS + 1, 1000]
    windows = Windows.of(
        Ragged.of_bytes(pa.array([generate_text(size, size) for size in sizes]))
    )
    for size, offset, starts in zip(sizes, windows.texts.offsets, windows.starts):
        assert (starts[0], starts[-1]) == (offset, offset + max(size - WINDOW_WORDS, 0))
        assert np.all(np.diff(starts) <= STRIDE_WORDS)


def test_detects_unseen_word_variants_and_toxicity_at_end_of_long_text(spark):
    texts = [
        generate_toxic_text(seed) if seed % 4 == 0 else generate_text(seed, 150)
        for seed in range(200)
    ]
    labels_df = create_df(
        spark,
        [(i, int(i % 4 == 0)) for i in range(200)]
        + [(1, None), (2, 7), (None, 1), (999, 1)],
        LABEL_SCHEMA,
    )
    model = toxicity.train(documents(spark, texts), labels_df)
    toxic_texts = [
        generate_toxic_text(1000),
        f"{generate_text(1001, 40)} GROBNEZ, snarfim!",
        f"{generate_text(1002, 30_000)} {generate_toxic_text(1003)}",
    ]
    clean_texts = [
        generate_text(1004, 150),
        generate_text(1002, 30_000),
        *EDGE_CASE_TEXTS,
    ]
    rows = sort_by_id(
        toxicity.score(documents(spark, toxic_texts + clean_texts), model)
    )
    assert [row.predicted for row in rows] == [1] * len(toxic_texts) + [0] * len(
        clean_texts
    )
    assert all(0 <= row.score <= 1 for row in rows)


@pytest.mark.parametrize(("labels", "expected"), [([], 0.5), ([(0, 0), (1, 0)], 0.25)])
def test_scores_fall_back_to_smoothed_label_mean_when_class_is_missing(
    spark, labels, expected
):
    docs_df = documents(spark, EDGE_CASE_TEXTS)
    scores = toxicity.score(
        docs_df, toxicity.train(docs_df, create_df(spark, labels, LABEL_SCHEMA))
    ).collect()
    assert [row.score for row in scores] == pytest.approx(
        [expected] * len(EDGE_CASE_TEXTS)
    )


def test_holdout_metrics_meet_thresholds(spark, medium):
    labels_df = spark.read.parquet(f"{medium}/labels.parquet")
    holdout_pdf = (
        queries.toxicity_scores(spark, medium)
        .where("held_out")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    assert compute_pairwise_auc(holdout_pdf.score, holdout_pdf.toxic) > 0.95
    assert holdout_pdf.predicted[holdout_pdf.toxic == 1].mean() > 0.85
    assert holdout_pdf.predicted[holdout_pdf.toxic == 0].mean() < 0.02
