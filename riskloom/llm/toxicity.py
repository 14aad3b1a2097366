"""Toxicity classification: train a recurrent network on a bounded labelled sample and score every text window."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, length, xxhash64

from riskloom.llm import toxicity_model
from riskloom.llm.documents import select_text_bytes
from riskloom.llm.sharing import share
from riskloom.llm.texts import Ragged, blocks
from riskloom.llm.toxicity_model import ToxicityModel
from riskloom.runtime import checkpoint, create_local_dataframe

TOXICITY_THRESHOLD = 0.7
SAMPLE_ROWS_PER_LABEL = 2000
SAMPLE_BYTES_PER_LABEL = 6 << 20
_TEXT_BYTES_PER_BATCH = 4 << 20


def train(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_label: int = SAMPLE_ROWS_PER_LABEL,
    bytes_per_label: int = SAMPLE_BYTES_PER_LABEL,
) -> ToxicityModel:
    """Train a model to predict the 0/1 ``toxic`` column of ``labels`` from document text.

    For each label, sample at most ``rows_per_label`` untruncated texts totalling at most ``bytes_per_label``,
    in order of their id hash. Other label values, including null, are ignored, and a document with both labels
    counts as toxic. If either class is missing, the model predicts the smoothed label mean for every text.
    """
    texts = select_text_bytes(docs)
    valid_labels = (
        labels.filter(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
    )
    hashed = valid_labels.join(
        texts.select("doc_id"), "doc_id", "left_semi"
    ).withColumn("draw", xxhash64("doc_id"))
    negatives, positives = (
        hashed.filter(col("toxic") == label).orderBy("draw").limit(rows_per_label)
        for label in (0, 1)
    )
    candidates = checkpoint(texts.join(broadcast(negatives.union(positives)), "doc_id"))
    remaining_bytes = [bytes_per_label] * 2
    selected_rows = []
    for row in sorted(
        candidates.select("draw", "toxic", length("text").alias("size")).collect()
    ):
        if row.size <= remaining_bytes[row.toxic]:
            remaining_bytes[row.toxic] -= row.size
            selected_rows.append({"draw": row.draw})
    sample_keys = create_local_dataframe(
        docs.sparkSession, selected_rows, candidates.select("draw").schema
    )
    sample = candidates.join(broadcast(sample_keys), "draw").toArrow().sort_by("draw")
    return toxicity_model.fit(
        Ragged.of_bytes(sample["text"].combine_chunks()), sample["toxic"].to_numpy()
    )


def score(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` (maximum window score, 0 to 1) and ``predicted`` (1 if ``score >= threshold``).

    Scores depend only on the text. Overlapping windows cover the full text, so a toxic passage in a long document
    is neither missed nor diluted. Null texts and texts with no words are scored as one empty window. Ids are
    handled as in ``deduplicate_by_id``, other columns are ignored, and empty input returns an empty result.
    """
    broadcast_model = share(docs.sparkSession, model)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, _TEXT_BYTES_PER_BATCH):
            scores = broadcast_model.value.scores(Ragged.of_bytes(batch["text"]))
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

    scored = select_text_bytes(docs).mapInArrow(
        score_batches, "doc_id long, score double"
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
