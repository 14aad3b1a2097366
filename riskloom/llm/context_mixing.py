"""A bitwise context-mixing language model (Mahoney, "Adaptive weighing of context models", 2005).

Each bit of a text is predicted in four steps:

1. Several predictors hash their context and look up how often it was followed by a 0 and by a 1.
2. A mixer sums their log odds, with weights gated by the bit position and the longest context's count.
3. An adaptive probability map refines the sum, conditioned on the preceding bits of the current byte.
4. A final mixer combines these terms. Its weights start equal for each text and are updated online.

An *event* packs a byte and the context available to the first three steps into 64 bits: the byte, up to six
preceding bytes, and its position within its word. Duplicate events are aggregated and predicted once.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskloom.llm.hashing import mix64
from riskloom.llm.texts import Ragged, split_words

END_MARKER = 0x0A
MAX_ORDER = 6
_WORD_POSITION_SHIFT = 56
_MAX_WORD_POSITION = 15
_PRIOR = 0.15
_CONFIDENCE_LEVELS = 8
_MAP_CELLS = 24
_INITIAL_WEIGHT = 0.25
_TRAINING_LEARNING_RATE = 0.05
_EVENTS_PER_STEP = 256
_SCORING_LEARNING_RATE = 0.0005
_BYTES_PER_STEP = 256
_TEXTS_PER_BATCH = 32
_EVENTS_PER_BATCH = 1024
# Lookup tables by byte and bit position (MSB first): the bit value, and the preceding bits prefixed with a 1.
_BITS = (np.arange(256)[:, None] >> np.arange(7, -1, -1)) & 1
_BYTE_NODES = (np.arange(256)[:, None] | 256) >> np.arange(8, 0, -1)
_NIBBLE_NODES = np.hstack(
    [_BYTE_NODES[:, :4], _BYTE_NODES[np.arange(256) % 16 * 16, :4]]
)


@dataclass(frozen=True)
class Context:
    """The previous ``order`` bytes and optional position in the word, hashed into ``2 ** bucket_bits`` buckets."""

    order: int
    bucket_bits: int
    with_place: bool = False

    @property
    def mask(self) -> int:
        return ((1 << 8 * self.order) - 1) << 8 | (
            _MAX_WORD_POSITION << _WORD_POSITION_SHIFT
        ) * self.with_place


CONTEXTS = (
    Context(1, 13),
    Context(2, 15),
    Context(2, 16, with_place=True),
    Context(3, 16),
    Context(4, 18),
)


def encode_events(texts: Ragged, contexts: Sequence[Context]) -> Ragged:
    """Encode each text as events: its lowercased words, each followed by a space, and then the end marker."""
    words, first_words = split_words(texts)
    ends = words.offsets[first_words[1:]]
    stream = np.concatenate(
        [np.zeros(7, np.uint8), np.insert(words.values, ends, END_MARKER)]
    )
    codes = np.ndarray(len(stream) - 7, ">u8", stream, strides=1).astype("<u8")
    events = Ragged(codes, words.offsets[first_words] + np.arange(len(first_words)))
    for pos in range(MAX_ORDER):
        codes[events.offsets[:-1][events.lengths > pos] + pos] &= np.uint64(
            (1 << 8 * (pos + 1)) - 1
        )
    codes.view(np.uint8)[7::8] = np.insert(
        np.minimum(words.places(), _MAX_WORD_POSITION).astype(np.uint8), ends, 0
    )
    codes &= np.bitwise_or.reduce(
        np.array([0xFF, *(context.mask for context in contexts)], np.uint64)
    )
    return events


def compute_slot_indices(codes: np.ndarray, contexts: Sequence[Context]) -> np.ndarray:
    """Return the counter index for each context, event and bit. A nibble's counters share a 16-slot bucket."""
    symbols = (codes & np.uint64(0xFF)).astype(np.intp)
    nibble_keys = np.stack([np.zeros_like(symbols), 16 + symbols // 16], axis=1).astype(
        np.uint64
    )
    nodes = _NIBBLE_NODES[symbols]
    slots = np.empty((len(contexts), len(codes), 8), np.intp)
    base = 0
    for context, context_slots in zip(contexts, slots):
        hashes = mix64((codes & np.uint64(context.mask))[:, None] | nibble_keys)
        buckets = (hashes >> np.uint64(64 - context.bucket_bits)).astype(
            np.intp
        ) * 16 + base
        np.add(np.repeat(buckets, 4).reshape(-1, 8), nodes, out=context_slots)
        base += 16 << context.bucket_bits
    return slots


def slot_count(contexts: Sequence[Context]) -> int:
    return sum(16 << context.bucket_bits for context in contexts)


def bits(codes: np.ndarray) -> np.ndarray:
    """Unpack each event's byte into its eight bits."""
    return _BITS[codes & np.uint64(0xFF)]


def init_parameters(contexts: Sequence[Context]) -> np.ndarray:
    """Return the initial mixer weights by context and gate, followed by the probability map corrections."""
    return np.append(
        np.full(len(contexts) * _CONFIDENCE_LEVELS * 8, _INITIAL_WEIGHT),
        np.zeros(256 * _MAP_CELLS),
    )


@dataclass(frozen=True)
class Counters:
    """Counts of observed zeros and ones per slot. The last context gates the mixer."""

    contexts: tuple[Context, ...]
    seen: np.ndarray

    def model(self, parameters: np.ndarray) -> "LanguageModel":
        """Build a scoring model from the counts and the trained ``parameters``."""
        zeros, ones = self.seen.T
        return LanguageModel(
            self.contexts,
            _log_odds(zeros, ones),
            _confidence_level(zeros + ones),
            parameters,
        )

    def learn(
        self, codes: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Fit the parameters to the counted events with mini-batch AdaGrad.

        Predictions use leave-one-out counts: one occurrence of each event is excluded to simulate unseen text.
        Returns the parameters and the number of bit predictions that used each one.
        """
        parameters = init_parameters(self.contexts)
        grad_sq_sum = np.full(len(parameters), 1.0)
        usage = np.zeros(len(parameters))
        order = np.lexsort((codes, mix64(codes >> np.uint64(8))))
        for batch in np.array_split(order, -(-len(order) // _EVENTS_PER_STEP)):
            targets, bit_counts = (
                bits(codes[batch]),
                self.seen[compute_slot_indices(codes[batch], self.contexts)],
            )
            zeros = bit_counts[..., 0] - (1 - targets)
            ones = bit_counts[..., 1] - targets
            inputs = _log_odds(zeros, ones)
            mixer_idx = (
                _gate_indices(_confidence_level(zeros[-1] + ones[-1]))
                + np.arange(len(inputs))[:, None, None] * _CONFIDENCE_LEVELS * 8
            )
            logits = (parameters[mixer_idx] * inputs).sum(axis=0)
            map_idx = len(inputs) * _CONFIDENCE_LEVELS * 8 + _map_cell_indices(
                codes[batch], logits
            )
            weight = np.broadcast_to(counts[batch, None], logits.shape)
            errors = [
                weight * (targets - _sigmoid(log_odds))
                for log_odds in (logits, logits + parameters[map_idx])
            ]
            param_idx = np.append(mixer_idx, map_idx)
            gradient = np.bincount(
                param_idx, np.append(inputs * errors[0], errors[1]), len(parameters)
            )
            grad_sq_sum += gradient**2
            parameters += _TRAINING_LEARNING_RATE * gradient / np.sqrt(grad_sq_sum)
            usage += np.bincount(
                param_idx, np.tile(weight.ravel(), len(inputs) + 1), len(parameters)
            )
        return parameters, usage


@dataclass(frozen=True)
class LanguageModel:
    """Per-counter log odds and confidence levels, with the mixer and probability map parameters."""

    contexts: tuple[Context, ...]
    log_odds: np.ndarray
    levels: np.ndarray
    parameters: np.ndarray

    def code_lengths(self, texts: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return the code length in bits and the number of predicted bytes for each text."""
        events = encode_events(texts, self.contexts)
        encoded = pc.dictionary_encode(pa.array(events.values))
        terms = self.terms(encoded.dictionary.to_numpy())
        event_ids = np.append(encoded.indices.to_numpy(), len(encoded.dictionary))
        lengths = events.lengths
        losses = np.zeros(len(texts))
        for batch in np.array_split(
            np.argsort(-lengths), -(-len(texts) // _TEXTS_PER_BATCH)
        ):
            losses[batch] = _read(
                terms, event_ids, events.offsets[batch], lengths[batch]
            )
        return losses, lengths

    def terms(self, codes: np.ndarray) -> np.ndarray:
        """Return the log odds of the observed bit by term, event and bit, with an all-zero padding event appended."""
        weights, corrections = np.split(
            self.parameters.astype(np.float32),
            [len(self.contexts) * _CONFIDENCE_LEVELS * 8],
        )
        weights = weights.reshape(len(self.contexts), -1)
        signs = (2 * _BITS - 1).astype(np.float32)
        terms = np.zeros((len(self.contexts) + 1, len(codes) + 1, 8), np.float32)
        for start in range(0, len(codes), _EVENTS_PER_BATCH):
            batch = codes[start : start + _EVENTS_PER_BATCH]
            batch_terms = terms[:, start : start + len(batch)]
            slots = compute_slot_indices(batch, self.contexts)
            gates = _gate_indices(self.levels.take(slots[-1]))
            np.multiply(
                self.log_odds.take(slots),
                weights.take(gates, axis=1),
                out=batch_terms[:-1],
            )
            batch_terms[-1] = corrections.take(
                _map_cell_indices(batch, batch_terms[:-1].sum(axis=0))
            )
            batch_terms *= signs[batch & np.uint64(0xFF)]
        return terms


def _read(
    terms: np.ndarray, event_ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute the code length in bits of each text in a batch, which must be sorted by descending length.

    Each chunk of bytes is scored before it is used to update the online mixer weights.
    """
    weights = np.ones((len(starts), 1, len(terms)), np.float32)
    losses = np.zeros(len(starts))
    for offset in range(0, lengths[0], _BYTES_PER_STEP):
        n_active = np.count_nonzero(lengths > offset)
        positions = np.arange(offset, offset + _BYTES_PER_STEP)
        indices = np.where(
            positions < lengths[:n_active, None],
            starts[:n_active, None] + positions,
            -1,
        )
        inputs = (
            terms.take(event_ids[indices], axis=1)
            .reshape(len(terms), n_active, -1)
            .transpose(1, 0, 2)
        )
        odds_against = np.exp(np.minimum(-weights[:n_active] @ inputs, 80))
        inverse_prob = 1 + odds_against
        losses[:n_active] += np.log(inverse_prob).sum(axis=(1, 2))
        gradient = inputs @ (odds_against / inverse_prob).transpose(0, 2, 1)
        weights[:n_active] = np.clip(
            weights[:n_active] + _SCORING_LEARNING_RATE * gradient.transpose(0, 2, 1),
            0,
            2,
        )
    return losses / np.log(2) - 8 * (-lengths % _BYTES_PER_STEP)


def _log_odds(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    return np.log((ones + _PRIOR) / (zeros + _PRIOR))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _confidence_level(counts: np.ndarray) -> np.ndarray:
    """Bucket counts on a log scale: 0 if unobserved, then one level per factor of four up to the maximum."""
    return np.minimum((np.frexp(counts)[1] + 1) // 2, _CONFIDENCE_LEVELS - 1).astype(
        np.uint8
    )


def _gate_indices(levels: np.ndarray) -> np.ndarray:
    return levels * np.intp(8) + np.arange(8)


def _map_cell_indices(codes: np.ndarray, logits: np.ndarray) -> np.ndarray:
    bins = np.clip(logits + _MAP_CELLS / 2, 0, _MAP_CELLS - 1).astype(np.intp)
    return _BYTE_NODES[codes & np.uint64(0xFF)] * _MAP_CELLS + bins
