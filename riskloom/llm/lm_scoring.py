"""Train the context-mixing model on a full corpus and score documents with it.

Training counts every event in the training texts and aggregates those counts into the predictors' counters.
The mixer and its probability map are trained online on the counted events, in shards determined only by the
events, and the per-shard parameters are averaged, weighted by usage. Only fixed-size tables are collected to
the driver.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, shiftright, xxhash64

from riskloom.llm import context_mixing
from riskloom.llm.context_mixing import (
    CONTEXTS,
    MAX_ORDER,
    Context,
    Counters,
    LanguageModel,
)
from riskloom.llm.counting import Counts, count_by_key, aggregate_counts
from riskloom.llm.documents import select_text_bytes
from riskloom.llm.sharing import share
from riskloom.llm.texts import Ragged, blocks
from riskloom.runtime import materialise_to_parquet

EVENTS_PER_SHARD = 1 << 16
_TEXT_BYTES_PER_BATCH = 4 << 20


def train(docs: DataFrame, contexts: Sequence[Context] = CONTEXTS) -> LanguageModel:
    """Train on the full text of every document. A model trained on an empty corpus scores eight bits per byte."""
    if max(context.order for context in contexts) > MAX_ORDER:
        raise ValueError(f"A context reaches back {MAX_ORDER} bytes at most")

    def count_events(batches: Iterator[pa.RecordBatch]) -> Iterator[Counts]:
        for block in blocks(batches, _TEXT_BYTES_PER_BATCH):
            yield count_by_key(
                pa.array(
                    context_mixing.encode_events(
                        Ragged.of_bytes(block["text"]), contexts
                    ).values.view(np.int64)
                )
            )

    events = materialise_to_parquet(
        aggregate_counts(
            select_text_bytes(docs).select("text"), count_events, "event", "long"
        )
    )
    counters = _fit_counters(events, tuple(contexts))
    return counters.model(_fit_parameters(events, counters))


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``score`` (the log10 probability of the full text) and ``bits_per_byte``.

    Text is normalised to its words, with A-Z lowercased and one space after each word, followed by an end
    marker. Null or empty text consists of that marker alone. Documents are scored independently. Ids are handled
    as in ``deduplicate_by_id``, other columns are ignored, and empty input returns an empty result.
    """
    shared_model = share(docs.sparkSession, model)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, _TEXT_BYTES_PER_BATCH):
            n_bits, n_bytes = shared_model.value.code_lengths(
                Ragged.of_bytes(block["text"])
            )
            scores = {"score": -n_bits * np.log10(2), "bits_per_byte": n_bits / n_bytes}
            yield pa.record_batch({"doc_id": block["doc_id"], **scores})

    return select_text_bytes(docs).mapInArrow(
        score_batches, "doc_id long, score double, bits_per_byte double"
    )


def _fit_counters(events: DataFrame, contexts: tuple[Context, ...]) -> Counters:
    def count_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[Counts]:
        for batch in batches:
            event_codes = batch["event"].to_numpy().view(np.uint64)
            cells = 2 * context_mixing.compute_slot_indices(
                event_codes, contexts
            ) + context_mixing.bits(event_codes)
            yield cells.astype(np.int32).ravel(), np.broadcast_to(
                batch["n"].to_numpy()[:, None], cells.shape
            ).ravel()

    # Events with the same suffix update the same counters, so co-locating them lets tasks pre-aggregate most counts.
    suffix = col("event").bitwiseAND(0xFFFFFF00)
    events_by_suffix = events.repartition(suffix).sortWithinPartitions(
        suffix.bitwiseAND(0xFFFF00), suffix
    )
    totals = (
        aggregate_counts(events_by_suffix, count_bits, "cell", "int")
        .withColumn("n", col("n").cast("float"))
        .toArrow()
    )
    bit_counts = np.zeros(2 * context_mixing.slot_count(contexts), np.float32)
    bit_counts[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    return Counters(contexts, bit_counts.reshape(-1, 2))


def _fit_parameters(events: DataFrame, counters: Counters) -> np.ndarray:
    shared_counters = share(events.sparkSession, counters)

    def fit_shard(shard: pa.Table) -> pa.Table:
        values, usage = shared_counters.value.learn(
            shard["event"].to_numpy().view(np.uint64), shard["n"].to_numpy()
        )
        used_indices = np.flatnonzero(usage)
        return pa.table(
            {
                "place": used_indices,
                "value": values[used_indices],
                "usage": usage[used_indices],
            }
        )

    shard_id = pmod(
        xxhash64(shiftright("event", 8)), lit(events.count() // EVENTS_PER_SHARD + 1)
    )
    shards = events.withColumn("shard", shard_id).groupBy("shard")
    shard_parameters = shards.applyInArrow(
        fit_shard, "place long, value double, usage double"
    )
    weighted_mean = (F.sum(col("value") * col("usage")) / F.sum("usage")).alias("value")
    mean_parameters = shard_parameters.groupBy("place").agg(weighted_mean).toArrow()
    shared_counters.destroy()
    parameters = context_mixing.init_parameters(counters.contexts)
    parameters[mean_parameters["place"].to_numpy()] = mean_parameters[
        "value"
    ].to_numpy()
    return parameters
