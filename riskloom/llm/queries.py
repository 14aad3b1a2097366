"""Named queries: each applies one operator, with its production settings, to a full table in a data folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
)

from riskloom.llm import (
    boilerplate,
    bpe,
    decontamination,
    html_text,
    lm_scoring,
    quality,
    repeats,
    simhash,
    token_files,
    toxicity,
    unigram,
)
from riskloom.llm.documents import fold
from riskloom.llm.tokenizing import ByteLevelTokenizer
from riskloom.runtime import create_work_dir
from riskloom.sources import files
from riskloom.sources.data_folder import get_table_path

_SMALLEST_SPLIT_BYTES = 4 * 1024 * 1024


def read_table(spark: SparkSession, data: str, table: str) -> DataFrame:
    """Read a table from the data folder, repartitioning across all cores if it is too small for Spark to split."""
    path = get_table_path(data, table)
    parallelism = spark.sparkContext.defaultParallelism
    df = spark.read.parquet(path)
    is_small_file = (
        files.is_file(spark, path)
        and files.size(spark, path) < parallelism * _SMALLEST_SPLIT_BYTES
    )
    return df.repartition(parallelism) if is_small_file else df


def quality_verdicts(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, whether it fails a base rule and whether it is kept."""
    report = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    evaluated_docs = quality.apply_quality_rules(
        read_table(spark, data, "documents"), report=report
    )
    base_failed = quality.rejected_by_any(
        quality.BASE_RULES, {name: col(name) for name in report}
    )
    return evaluated_docs.select(
        "doc_id", *report, base_failed.alias("base_failed"), "kept"
    )


def page_texts(spark: SparkSession, data: str) -> DataFrame:
    """Return the visible text of each page, preserving paragraph, list and table layout."""
    return html_text.extract_text(read_table(spark, data, "pages")).select(
        "page_id", "url", "text"
    )


def language_model_scores(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's log10 probability under the context-mixing model and under a unigram baseline.

    Both models are trained on 90% of the documents; ``held_out`` flags the rest.
    """
    docs = read_table(spark, data, "documents")
    held_out = fold(col("doc_id"), 10) == 0
    training_docs = docs.filter(~held_out)
    lm_scores = lm_scoring.score(docs, lm_scoring.train(training_docs))
    scores = unigram.compute_unigram_scores(docs, training_docs).join(
        lm_scores, "doc_id"
    )
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def near_duplicate_groups(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicates(read_table(spark, data, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_contamination(spark: SparkSession, data: str) -> DataFrame:
    """Return the number of words in each document that match benchmark items, with a digest of those items' ids."""
    benchmark = spark.read.parquet(get_table_path(data, "benchmark"))
    contamination = decontamination.detect_contamination(
        read_table(spark, data, "documents"), benchmark
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _digest(
            array_join(sort_array(col("item_ids").cast("array<string>")), ",")
        ).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def repeated_passages(spark: SparkSession, data: str) -> DataFrame:
    """Return the byte and span counts of each document's repeated passages, with a digest of the remaining bytes."""
    n_removed = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span["stop"] - span["start"],
    )
    return repeats.remove_repeats(read_table(spark, data, "documents")).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        _digest(col("kept")).alias("kept_sha256"),
    )


def documents_without_boilerplate(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's text with the boilerplate lines of its source removed."""
    cleaned_docs = boilerplate.strip_boilerplate(read_table(spark, data, "documents"))
    return cleaned_docs.select("doc_id", "source", "text", "n_lines_dropped")


def bpe_digests(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's BPE token count, with digests of the token ids and the decoded bytes."""
    encoded_docs = bpe.encode(
        read_table(spark, data, "documents"), bpe.Vocabulary.load(), round_trip=True
    )
    return encoded_docs.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        _digest(array_join(col("token_ids").cast("array<string>"), " ")).alias(
            "ids_sha256"
        ),
        _digest(col("decoded")).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's toxicity score and prediction. ``held_out`` flags the third whose labels are withheld."""
    docs = read_table(spark, data, "documents")
    held_out = fold(col("doc_id"), 3) == 1
    model = toxicity.train(
        docs, spark.read.parquet(get_table_path(data, "labels")).filter(~held_out)
    )
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def token_file_index(spark: SparkSession, data: str) -> DataFrame:
    """Write all documents as token shards, then read back each document's offset, length and checksum."""
    work_dir = create_work_dir(spark)
    token_files.write_tokens(
        read_table(spark, data, "documents"), work_dir, ByteLevelTokenizer.load()
    )
    tokenized_docs = token_files.read_tokens(spark, work_dir)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def _digest(value: Column) -> Column:
    return sha2(value, 256)
