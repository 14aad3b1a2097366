"""A smoothed word unigram model, used as a baseline for language model scores."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, length, lit, log10, zeroifnull

from riskloom.llm.counting import Counts, count_by_key, aggregate_counts
from riskloom.llm.documents import select_text_bytes
from riskloom.llm.sharing import share
from riskloom.llm.texts import Ragged, blocks, group_structs_by_parent, split_words
from riskloom.operators.keyed import join_skew_safe
from riskloom.runtime import materialise_to_parquet

SMOOTHING = 0.1
# Limits on the broadcast lookup table: number of words and bytes per word.
MAX_COMMON_WORDS = 1 << 20
MAX_COMMON_WORD_BYTES = 32
_TEXT_BYTES_PER_BATCH = 4 << 20


def compute_unigram_scores(
    docs_df: DataFrame, train_df: DataFrame, common_words: int = MAX_COMMON_WORDS
) -> DataFrame:
    """Return ``n_tokens``, ``n_known``, ``train_tokens`` and the log10 probability ``base_score`` per document.

    Text is split on ASCII whitespace, A-Z is lowercased, and one end token is appended. With N training tokens,
    V of them distinct, a token seen c times has probability (c + 0.1) / (N + 0.1 (V + 1)).
    Common words use a map-side broadcast lookup; all others are joined against the vocabulary.
    Null text is treated as empty. Ids are handled as in ``deduplicate_by_id`` and other columns are ignored.
    An empty ``docs_df`` produces no rows, and an empty ``train_df`` makes every token unknown.
    """
    train_texts_df = select_text_bytes(train_df)
    vocab_df = materialise_to_parquet(
        aggregate_counts(train_texts_df.select("text"), _count_words, "word", "binary")
    )
    # Safe to collect: N tokens have fewer than sqrt(2N) distinct counts.
    histogram = vocab_df.groupBy("n").count().toArrow().sort_by([("n", "descending")])
    counts = histogram["n"].to_numpy()
    words_per_count = histogram["count"].to_numpy()
    n_end_tokens = train_texts_df.count()
    total_tokens = int(counts @ words_per_count) + n_end_tokens
    vocab_size = int(words_per_count.sum()) + (n_end_tokens > 0)
    max_rare_count = int(
        counts[np.cumsum(words_per_count) > common_words].max(initial=0)
    )
    is_common = (col("n") > max_rare_count) & (length("word") <= MAX_COMMON_WORD_BYTES)

    partial_scores_df = materialise_to_parquet(
        _look_up_common(
            select_text_bytes(docs_df), vocab_df.filter(is_common).toArrow()
        )
    )
    rare_words_df = join_skew_safe(
        partial_scores_df.select("doc_id", inline("rare")),
        vocab_df.filter(~is_common),
        ["word"],
    )
    rare_scores_df = rare_words_df.groupBy("doc_id").agg(
        F.count("*").alias("rare_known"),
        F.sum(_log_likelihood_ratio(col("n"))).alias("rare_lift"),
    )
    n_tokens = col("n_words") + 1
    unknown_log_prob = np.log10(
        SMOOTHING / (total_tokens + SMOOTHING * (vocab_size + 1))
    )
    log_ratio = (
        col("lift") + zeroifnull("rare_lift") + _log_likelihood_ratio(lit(n_end_tokens))
    )
    return (
        partial_scores_df.drop("rare")
        .join(rare_scores_df, "doc_id", "left")
        .select(
            "doc_id",
            n_tokens.alias("n_tokens"),
            (col("known") + zeroifnull("rare_known") + int(n_end_tokens > 0)).alias(
                "n_known"
            ),
            lit(total_tokens).cast("long").alias("train_tokens"),
            (n_tokens * float(unknown_log_prob) + log_ratio).alias("base_score"),
        )
    )


def _log_likelihood_ratio(count: Column) -> Column:
    """Return the log10 likelihood ratio of a token with this count to an unknown token."""
    return log10(count / SMOOTHING + 1)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Counts]:
    for block in blocks(batches, _TEXT_BYTES_PER_BATCH):
        yield count_by_key(split_words(Ragged.of_bytes(block["text"]))[0].to_binaries())


def _look_up_common(texts_df: DataFrame, common_vocab: pa.Table) -> DataFrame:
    broadcast_vocab = share(texts_df.sparkSession, common_vocab.combine_chunks())

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, _TEXT_BYTES_PER_BATCH):
            words, text_offsets = split_words(Ragged.of_bytes(block["text"]))
            encoded = pc.dictionary_encode(words.to_binaries())
            word_ids = pc.index_in(broadcast_vocab.value["word"], encoded.dictionary)
            counts = np.zeros(len(encoded.dictionary))
            counts[word_ids.drop_null().to_numpy()] = (
                broadcast_vocab.value["n"].filter(word_ids.is_valid()).to_numpy()
            )
            log_ratios = np.log10(counts / SMOOTHING + 1)[encoded.indices.to_numpy()]
            rare_positions = np.flatnonzero(log_ratios == 0)
            doc_indices = (
                np.searchsorted(text_offsets, rare_positions, side="right") - 1
            )
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "n_words": np.diff(text_offsets),
                    "known": np.diff(text_offsets)
                    - np.bincount(doc_indices, minlength=len(block)),
                    "lift": Ragged(log_ratios, text_offsets).sums(),
                    "rare": group_structs_by_parent(
                        doc_indices,
                        len(block),
                        word=encoded.take(rare_positions).dictionary_decode(),
                    ),
                }
            )

    schema = "doc_id long, n_words long, known long, lift double, rare array<struct<word binary>>"
    return texts_df.mapInArrow(look_up, schema)
