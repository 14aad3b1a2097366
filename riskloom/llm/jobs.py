"""Corpus operator jobs that read Parquet paths and write a new Parquet folder. Jobs fail if the output exists."""

from pyspark.sql import DataFrame, SparkSession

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
)
from riskloom.llm.tokenizing import ByteLevelTokenizer
from riskloom.sources import files


def extract_text(spark: SparkSession, pages: str, output: str) -> DataFrame:
    """Extract the visible ``text`` from each page's ``html``, preserving its layout."""
    return _write_and_reload(html_text.extract_text(_read(spark, pages)), output)


def judge_quality(spark: SparkSession, documents: str, output: str) -> DataFrame:
    """Apply the quality rules, adding a ``kept`` flag and the rejecting rule, if any, as ``rejected_by``."""
    return _write_and_reload(
        quality.apply_quality_rules(_read(spark, documents)), output
    )


def strip_boilerplate(
    spark: SparkSession,
    documents: str,
    output: str,
    host: str = "source",
    ratio: float = boilerplate.PAGE_RATIO_THRESHOLD,
) -> DataFrame:
    """Remove lines that appear in more than ``ratio`` of the pages with the same value in the ``host`` column."""
    return _write_and_reload(
        boilerplate.strip_boilerplate(_read(spark, documents), host, ratio), output
    )


def drop_near_duplicates(
    spark: SparkSession,
    documents: str,
    output: str,
    max_distance: int = simhash.MAX_DISTANCE,
) -> DataFrame:
    """Keep one document per near-duplicate group, linking SimHashes within Hamming distance ``max_distance``."""
    return _write_and_reload(
        simhash.keep_one_per_group(_read(spark, documents), max_distance=max_distance),
        output,
    )


def remove_repeats(
    spark: SparkSession, documents: str, output: str, min_bytes: int = repeats.MIN_BYTES
) -> DataFrame:
    """Write each document's repeated spans of at least ``min_bytes``, and the bytes left after removing them."""
    return _write_and_reload(
        repeats.remove_repeats(_read(spark, documents), min_bytes), output
    )


def find_contamination(
    spark: SparkSession, documents: str, benchmark: str, output: str
) -> DataFrame:
    """Write each document's word overlap with the benchmark and the items it matches."""
    return _write_and_reload(
        decontamination.detect_contamination(
            _read(spark, documents), _read(spark, benchmark)
        ),
        output,
    )


def score_language(
    spark: SparkSession, documents: str, training: str, output: str
) -> DataFrame:
    """Write each document's bits per byte under a context-mixing model trained on the ``training`` documents."""
    return _write_and_reload(
        lm_scoring.score(
            _read(spark, documents), lm_scoring.train(_read(spark, training))
        ),
        output,
    )


def score_toxicity(
    spark: SparkSession, documents: str, labels: str, output: str
) -> DataFrame:
    """Write each document's toxicity score from a network trained on the labelled documents."""
    docs = _read(spark, documents)
    return _write_and_reload(
        toxicity.score(docs, toxicity.train(docs, _read(spark, labels))), output
    )


def encode_bpe(
    spark: SparkSession, documents: str, output: str, ranks: str | None = None
) -> DataFrame:
    """Write each document's byte-level BPE token ids, using the merge ranks in the ``ranks`` file."""
    return _write_and_reload(
        bpe.encode(_read(spark, documents), bpe.Vocabulary.load(ranks)), output
    )


def write_token_shards(
    spark: SparkSession, documents: str, output: str, tokenizer: str | None = None
) -> DataFrame:
    """Write all documents' token ids as Simple-8b shards with a manifest."""
    docs = _read(spark, documents)
    output_dir = files.qualify_path(spark, output)
    return token_files.write_tokens(
        docs, output_dir, ByteLevelTokenizer.load(tokenizer)
    )


JOBS = (
    extract_text,
    judge_quality,
    strip_boilerplate,
    drop_near_duplicates,
    remove_repeats,
    find_contamination,
    score_language,
    score_toxicity,
    encode_bpe,
    write_token_shards,
)


def _read(spark: SparkSession, path: str) -> DataFrame:
    files.require_path(spark, path)
    return spark.read.parquet(path)


def _write_and_reload(df: DataFrame, output: str) -> DataFrame:
    df.write.parquet(output)
    return df.sparkSession.read.parquet(output)
