"""A wrapper around a byte-level ``tokenizers`` tokenizer that caches the encoding of each distinct word."""

import json
import os
from functools import cached_property
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from riskloom.llm.texts import SPACE, Ragged

MEMORY_BYTES = 64 * 1024 * 1024
_WORDS_PER_CALL = 256


class ByteLevelTokenizer:
    """Produces the same ids as ``tokenizers`` does on full texts. Special token strings are treated as plain text."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_supported = (
            pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer.get("add_prefix_space")
            and not config["normalizer"]
        )
        if pre_tokenizer.get("type") != "ByteLevel" or not is_supported:
            raise ValueError(
                "The tokenizer must be byte-level, with no normalizer and no prefix space"
            )
        self.definition = definition
        self.known_words = pa.array([], pa.binary())
        self.known_ids = pa.array([], pa.list_(pa.uint32()))

    @classmethod
    def load(cls, path: str | None = None) -> "ByteLevelTokenizer":
        """Load a tokenizer file on the driver. Defaults to ``$TOKENIZER_DIR/byte_bpe_50k.json``."""
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
            encoding="utf-8",
        ) as file:
            return cls(file.read())

    def encode(self, texts: Ragged) -> Ragged:
        """Encode each UTF-8 text as token ids."""
        boundaries = _word_bounds(texts)
        words = pc.dictionary_encode(Ragged(texts.values, boundaries).to_binaries())
        ids = self._look_up(words.dictionary).take(words.indices)
        return Ragged(
            ids.flatten().to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(boundaries, texts.offsets)],
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words, caching new words until the cache reaches ``MEMORY_BYTES``."""
        match_indices = pc.index_in(self.known_words, words)
        hit_indices = match_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_words = words.take(miss_indices)
        new_ids = self._merge(new_words)
        ids = pa.concat_arrays(
            [self.known_ids.filter(match_indices.is_valid()), new_ids]
        )
        if self.known_words.nbytes + self.known_ids.nbytes < MEMORY_BYTES:
            self.known_words = pa.concat_arrays([self.known_words, new_words])
            self.known_ids = pa.concat_arrays([self.known_ids, new_ids])
        return ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def _merge(self, words: pa.Array) -> pa.Array:
        """Encode words in batches, then split the token ids by word using cumulative byte lengths."""
        encodings = (
            self._library.encode_batch_fast(
                [batch], is_pretokenized=True, add_special_tokens=False
            )[0]
            for batch in batched(
                words.cast(pa.string()).to_numpy(zero_copy_only=False), _WORDS_PER_CALL
            )
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
        )
        offsets = np.searchsorted(
            np.cumsum(self._token_bytes[ids]),
            Ragged.of_bytes(words).offsets,
            side="right",
        )
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)

    @cached_property
    def _library(self) -> Tokenizer:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        return np.array(
            [
                len(self._library.id_to_token(i) or "")
                for i in range(self._library.get_vocab_size())
            ]
        )


def _word_bounds(texts: Ragged) -> np.ndarray:
    """Return the offsets of text boundaries and of spaces adjacent to a visible ASCII character.

    These are safe split points because a pre-token always starts there.
    """
    is_visible = (texts.values > SPACE) & (texts.values < 0x7F)
    is_boundary = np.zeros(len(texts.values) + 1, bool)
    is_boundary[1:-2] = (texts.values[1:-1] == SPACE) & (
        is_visible[:-2] | is_visible[2:]
    )
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)
