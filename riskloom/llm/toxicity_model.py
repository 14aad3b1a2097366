"""Feature extraction, windowing and training for the toxicity model.

Each word is represented by its embedding concatenated with the max-pooled embeddings of its character n-grams,
so inflected and misspelled forms resemble known ones. Words and n-grams associated with the label in the training
sample get dedicated embedding rows, initialised from the association strength; all others share hash buckets.

Labels apply to whole texts, and a text's score is the maximum over its windows. Training therefore alternates
between selecting each text's highest-scoring window and fitting those windows to their texts' labels.
"""

from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskloom.llm import gru
from riskloom.llm.hashing import hash_ngrams, mix64, word_hashes
from riskloom.llm.texts import (
    ALPHANUMERIC_TABLE,
    SPACE,
    Ragged,
    split_by_size,
    concat_ranges,
    split_words,
)

NGRAM_BYTES = (4, 5, 6, 7)
WINDOW_WORDS = 96
STRIDE_WORDS = 72
EMBEDDING_SIZE = 8
HIDDEN_SIZE = 12
DEDICATED_EMBEDDING_ROWS = 4096
SHARED_EMBEDDING_ROWS = 1024
# Log likelihood ratio above which an association with the label is unlikely to be chance, given so many features.
_SIGNIFICANCE_THRESHOLD = 9.0
_SEARCHES = 3
_STEPS_PER_SEARCH = 60
_WINDOWS_PER_KIND = 16
# Fraction of words represented only by their n-grams in each training step, to simulate out-of-vocabulary words.
_WORD_DROPOUT = 0.15
_LEARNING_RATE = 0.01
_EMBEDDING_LEARNING_RATE = 0.02
_WINDOWS_PER_BATCH = 384
_BYTES_PER_BATCH = 1 << 15


@dataclass(frozen=True)
class Windows:
    """Overlapping sliding windows over a batch of texts. A text with no words has one empty window."""

    lexicon: Ragged
    """The distinct words."""
    texts: Ragged
    """Each text encoded as indices into the lexicon."""
    starts: Ragged
    """The start offsets of each text's windows in ``texts.values``."""
    stops: np.ndarray

    @classmethod
    def of(cls, texts: Ragged) -> "Windows":
        words, text_offsets = split_words(texts, ALPHANUMERIC_TABLE)
        encoded = pc.dictionary_encode(words.to_binaries())
        window_counts = 1 - (
            np.minimum(WINDOW_WORDS - np.diff(text_offsets), 0) // STRIDE_WORDS
        )
        text_starts = np.repeat(text_offsets[:-1], window_counts)
        stops = np.repeat(text_offsets[1:], window_counts)
        starts = text_starts + STRIDE_WORDS * concat_ranges(
            np.zeros_like(window_counts), window_counts
        )
        starts = np.maximum(np.minimum(starts, stops - WINDOW_WORDS), text_starts)
        word_ids = Ragged(np.append(encoded.indices.to_numpy(), -1), text_offsets)
        return cls(
            Ragged.of_bytes(encoded.dictionary),
            word_ids,
            Ragged.of_lengths(starts, window_counts),
            stops,
        )

    def words(self, window_ids: np.ndarray) -> np.ndarray:
        """Return word ids indexed by (step, window), padded with -1 past the end of the text."""
        positions = self.starts.values[window_ids] + np.arange(WINDOW_WORDS)[:, None]
        return self.texts.values[
            np.where(positions < self.stops[window_ids], positions, -1)
        ]


@dataclass(frozen=True)
class ToxicityModel:
    """GRU classifier. Embedding row 0 is padding, followed by the ``own_features`` rows and the hash buckets."""

    own_features: np.ndarray
    embeddings: np.ndarray
    network: gru.Parameters

    def scores(self, texts: Ragged) -> np.ndarray:
        """Return each text's maximum toxicity probability over its windows."""
        windows = Windows.of(texts)
        max_logits = np.maximum.reduceat(
            self.window_logits(windows), windows.starts.offsets[:-1]
        )
        return gru.sigmoid(max_logits.astype(np.float64))

    def window_logits(self, windows: Windows) -> np.ndarray:
        vectors = self.vectors(windows.lexicon)
        window_ids = np.arange(len(windows.stops))
        batches = map(
            windows.words,
            np.array_split(window_ids, -(-len(window_ids) // _WINDOWS_PER_BATCH)),
        )
        return np.concatenate(
            [
                gru.compute_logits(
                    self.network,
                    _gather_input_vectors(vectors, word_ids),
                    word_ids >= 0,
                )
                for word_ids in batches
            ]
        )

    def vectors(self, lexicon: Ragged) -> np.ndarray:
        """Return the input vector for each word, plus a final row of zeros for padding."""
        vectors = np.zeros((len(lexicon) + 1, 2 * EMBEDDING_SIZE), np.float32)
        for start, stop in split_by_size(lexicon.lengths, _BYTES_PER_BATCH):
            words = lexicon.part(start, stop)
            vectors[start:stop] = self.embed(words, *self.rows(words))
        return vectors

    def rows(self, words: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedding row indices of the words, and of their n-grams indexed by (length, start byte)."""

        def look_up_rows(features: np.ndarray) -> np.ndarray:
            hashes = features.ravel()
            rows = (
                (hashes & np.uint64(SHARED_EMBEDDING_ROWS - 1)).astype(np.intp)
                + 1
                + len(self.own_features)
            )
            dedicated_ids = pc.index_in(pa.array(hashes), pa.array(self.own_features))
            rows[pc.indices_nonzero(dedicated_ids.is_valid()).to_numpy()] = (
                dedicated_ids.drop_null().to_numpy() + 1
            )
            return (rows * (hashes != 0)).reshape(features.shape)

        return look_up_rows(word_hashes(words)), look_up_rows(
            _extract_ngram_features(words)
        )

    def embed(
        self, words: Ragged, word_rows: np.ndarray, ngram_rows: np.ndarray
    ) -> np.ndarray:
        pooled_ngrams = np.maximum.reduceat(
            self.embeddings.take(ngram_rows, axis=0).max(axis=0), words.offsets[:-1]
        )
        return np.hstack([self.embeddings[word_rows], pooled_ngrams])


def fit(texts: Ragged, labels: np.ndarray, seed: int = 0) -> ToxicityModel:
    """Train on texts labelled 0 or 1. If either class is missing, the model predicts the smoothed label mean."""
    rng = np.random.default_rng(seed)
    network = gru.init_parameters(2 * EMBEDDING_SIZE, HIDDEN_SIZE, rng)
    if len(set(labels.tolist())) < 2:
        network["heads"][:] = 0
        network["offset"][:] = np.log(
            (labels.sum() + 1) / (len(labels) - labels.sum() + 1)
        )
        return ToxicityModel(
            np.zeros(0, np.uint64),
            np.zeros((1 + SHARED_EMBEDDING_ROWS, EMBEDDING_SIZE), np.float32),
            network,
        )

    unique_indices = _deduplicate_texts(texts, labels)
    windows = Windows.of(Ragged.of_bytes(texts.to_binaries().take(unique_indices)))
    labels = labels[unique_indices]
    dedicated_features, strengths = _select_predictive_features(windows, labels)
    embeddings = rng.normal(
        0, 0.01, (1 + len(dedicated_features) + SHARED_EMBEDDING_ROWS, EMBEDDING_SIZE)
    ).astype(np.float32)
    embeddings[0] = 0
    embeddings[1 : 1 + len(dedicated_features)] += strengths[:, None]
    model = ToxicityModel(dedicated_features, embeddings, network)
    optimiser = gru.Adam(network)

    negative_windows = np.flatnonzero(labels[windows.starts.owners()] == 0)
    targets = np.repeat([1, 0, 0], _WINDOWS_PER_KIND)
    for search_round in range(_SEARCHES):
        if search_round:
            window_scores = model.window_logits(windows)
        else:
            window_scores = (
                model.vectors(windows.lexicon)
                .sum(axis=1)[windows.words(np.arange(len(windows.stops)))]
                .sum(0)
            )
        top_windows = windows.starts.offsets[:-1] + [
            scores.argmax() for scores in Ragged(window_scores, windows.starts.offsets)
        ]
        sampling_pools = (
            top_windows[labels == 1],
            top_windows[labels == 0],
            negative_windows,
        )
        for _ in range(_STEPS_PER_SEARCH):
            batch = np.concatenate(
                [rng.choice(pool, _WINDOWS_PER_KIND) for pool in sampling_pools]
            )
            optimiser.step(
                _update_embeddings(model, windows, batch, targets, rng),
                _LEARNING_RATE / (1 + search_round),
            )
    return model


def _update_embeddings(
    model: ToxicityModel,
    windows: Windows,
    window_ids: np.ndarray,
    labels: np.ndarray,
    rng: np.random.Generator,
) -> gru.Parameters:
    """Apply one SGD step to the embeddings for a batch of windows, and return the network's gradients."""
    word_ids = windows.words(window_ids)
    unique_ids = np.unique(word_ids[word_ids >= 0])
    local_ids = np.where(
        word_ids >= 0, np.searchsorted(unique_ids, word_ids), len(unique_ids)
    )
    words = windows.lexicon.cut(
        windows.lexicon.offsets[unique_ids], windows.lexicon.offsets[unique_ids + 1]
    )
    word_rows, ngram_rows = model.rows(words)
    word_rows *= rng.random(len(word_rows)) >= _WORD_DROPOUT
    vectors = np.pad(model.embed(words, word_rows, ngram_rows), ((0, 1), (0, 0)))
    d_network, d_inputs = gru.compute_gradients(
        model.network, _gather_input_vectors(vectors, local_ids), word_ids >= 0, labels
    )

    d_vectors = [
        np.bincount(local_ids.ravel(), d_input.ravel(), len(vectors))[:-1]
        for d_input in d_inputs.swapaxes(0, 1)
    ]
    byte_to_word = words.owners()
    n_rows = len(model.embeddings)
    for dim, values in enumerate(model.embeddings.T):
        ngram_dim = EMBEDDING_SIZE + dim
        length_indices, positions = np.nonzero(
            values[ngram_rows] == vectors[byte_to_word, ngram_dim]
        )
        d_ngrams = np.bincount(
            ngram_rows[length_indices, positions],
            d_vectors[ngram_dim][byte_to_word[positions]],
            n_rows,
        )
        values[1:] -= (
            _EMBEDDING_LEARNING_RATE
            * (d_ngrams + np.bincount(word_rows, d_vectors[dim], n_rows))[1:]
        )
    return d_network


def _gather_input_vectors(vectors: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(vectors.take(word_ids, axis=0).swapaxes(1, 2))


def _extract_ngram_features(words: Ragged) -> np.ndarray:
    """Hash the n-grams of each space-padded word, indexed by (length, start byte), with 0 where none fits."""
    padded = np.concatenate(
        [[SPACE], words.values, np.zeros(8)], dtype=np.uint8, casting="unsafe"
    )
    packed = np.ndarray(len(words.values), "<u8", padded, strides=1).copy()
    bytes_left = (
        np.repeat(words.offsets[1:], words.lengths) - np.arange(len(words.values)) + 1
    )
    return np.stack(
        [
            mix64(packed & np.uint64((1 << 8 * size) - 1)) * (bytes_left >= size)
            for size in NGRAM_BYTES
        ]
    )


def _deduplicate_texts(texts: Ragged, labels: np.ndarray) -> np.ndarray:
    """Return the indices of texts that are not near-duplicates of earlier texts with the same label.

    Duplicates would make all of their words appear predictive.
    """
    words, text_offsets = split_words(texts, ALPHANUMERIC_TABLE)
    seen, unique_indices = (set(), set()), []
    for index, (hashes, label) in enumerate(
        zip(Ragged(word_hashes(words), text_offsets), labels)
    ):
        sketch = set(np.unique(hash_ngrams(hashes, 3))[:8].tolist())
        if 2 * len(sketch & seen[label]) <= len(sketch):
            unique_indices.append(index)
        seen[label].update(sketch)
    return np.array(unique_indices)


def _select_predictive_features(
    windows: Windows, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word and n-gram hashes significantly associated with toxicity, and their strengths in [0, 1]."""
    lexicon = windows.lexicon
    batches = [
        lexicon.part(start, stop)
        for start, stop in split_by_size(lexicon.lengths, _BYTES_PER_BATCH)
    ]
    hashes = chain(
        map(word_hashes, batches),
        (_extract_ngram_features(batch).T.ravel() for batch in batches),
    )
    encoded = pc.dictionary_encode(
        pa.chunked_array(hashes, pa.uint64())
    ).combine_chunks()
    word_features, ngram_features = np.split(encoded.indices.to_numpy(), [len(lexicon)])
    ngrams = Ragged(ngram_features, lexicon.offsets * len(NGRAM_BYTES))
    doc_counts = np.zeros((2, len(encoded.dictionary)), np.int32)
    for word_ids, label in zip(windows.texts, labels):
        unique_ids = np.unique(word_ids)
        doc_counts[label][
            np.append(
                word_features[unique_ids],
                ngrams.cut(
                    ngrams.offsets[unique_ids], ngrams.offsets[unique_ids + 1]
                ).values,
            )
        ] += 1

    candidates = np.flatnonzero(doc_counts[1] > 1)
    (n_clean, n_toxic), base_rate = doc_counts[:, candidates], labels.mean()
    toxic_rate = np.clip(n_toxic / (n_clean + n_toxic), base_rate, 1 - 1e-9)
    log_likelihood_ratio = n_toxic * np.log(toxic_rate / base_rate) + n_clean * np.log(
        (1 - toxic_rate) / (1 - base_rate)
    )
    strengths = ((toxic_rate - base_rate) / (1 - base_rate)) ** 4 * np.clip(
        2 * log_likelihood_ratio / _SIGNIFICANCE_THRESHOLD - 1.5, 0, 1
    )
    top_indices = np.argsort(-strengths, kind="stable")[
        : min(DEDICATED_EMBEDDING_ROWS, np.count_nonzero(strengths))
    ]
    return (
        encoded.dictionary.to_numpy()[candidates[top_indices]],
        strengths[top_indices],
    )
