"""Corpus preprocessing pipeline: filter, strip boilerplate, deduplicate, decontaminate and tokenise.

Each stage is materialised to Parquet, so losing an executor recomputes at most part of one stage.
All stages but the last preserve the document schema. The first stage drops null, empty and short texts;
the third drops null and duplicate ids. An empty input produces an empty result.

    spark-submit --conf spark.checkpoint.dir=hdfs:///tmp/corpus corpus_pipeline.py DATA_FOLDER OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2, size

from riskloom.llm import boilerplate, bpe, decontamination, quality, simhash
from riskloom.llm.queries import read_table
from riskloom.runtime import materialise_to_parquet
from riskloom.session import get_session
from riskloom.sources.data_folder import get_table_path


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass all quality rules."""
    return quality.keep_good(docs)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines, detected per source, from each document."""
    return boilerplate.strip_boilerplate(docs, count_as=None)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document from each group of SimHash near duplicates."""
    return simhash.keep_one_per_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table in ``sf_dir``."""
    return decontamination.keep_uncontaminated(
        docs, spark.read.parquet(get_table_path(sf_dir, "benchmark"))
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as BPE token ids, with a SHA-256 of the decoded bytes to verify the round trip."""
    encoded_df = bpe.encode(docs, bpe.Vocabulary.load(), round_trip=True)
    n_tokens = size("token_ids").cast("long").alias("n_tokens")
    return encoded_df.select(
        "doc_id", "token_ids", n_tokens, sha2("decoded", 256).alias("decoded_sha256")
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise_to_parquet(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn the documents of a data folder into token ids."
    )
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the encoded documents")
    arguments = parser.parse_args()
    run(get_session(), arguments.data).write.parquet(arguments.output)
