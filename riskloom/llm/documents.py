"""Helpers for preparing document tables for the operators and splitting text into words or lines."""

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    lit,
    max_by,
    regexp_extract_all,
    split,
    struct,
    transform,
)

from riskloom.llm.sharing import limit_arrow_batch_size
from riskloom.operators.keyed import broadcast_if_small
from riskloom.runtime import checkpoint

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

log = logging.getLogger(__name__)


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, for operators that use it as a key.

    Rows with a null id are dropped. Among duplicates, the row with the lexicographically greatest text is kept.
    If all ids are unique and non-null, the input is returned unchanged after scanning only that column.
    """
    invalid_ids = (
        docs.groupBy("doc_id")
        .count()
        .filter(col("doc_id").isNull() | (col("count") > 1))
    )
    if invalid_ids.isEmpty():
        return docs
    log.warning("Some rows lack a doc_id or share one; each id is taken once")
    max_text_row = max_by(struct("*"), coalesce("text", lit("")))
    return (
        docs.filter(col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(max_text_row.alias("row"))
        .select("row.*")
    )


def select_text_bytes(docs: DataFrame) -> DataFrame:
    """Deduplicate by id and select ``doc_id`` and binary ``text`` for Python workers. Null text becomes empty."""
    limit_arrow_batch_size(docs.sparkSession)
    text = coalesce("text", lit("")).cast("binary")
    return deduplicate_by_id(docs).select(
        col("doc_id").cast("long"), text.alias("text")
    )


def without(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` and anti-join them with ``excluded_docs`` on ``doc_id``, preserving all columns."""
    excluded_ids = broadcast_if_small(checkpoint(excluded_docs.select("doc_id")))
    unique_docs = deduplicate_by_id(docs).select("doc_id", struct("*").alias("row"))
    return unique_docs.join(excluded_ids, "doc_id", "left_anti").select("row.*")


def fold(doc_id: Column, n_folds: int) -> Column:
    """Deterministically assign each document to one of ``n_folds`` folds by the CRC-32 of its id as a string."""
    return crc32(doc_id.cast("string").cast("binary")) % n_folds


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def lines(text: Column) -> Column:
    """Split text on line feeds, keeping blank lines."""
    return split(text, "\n")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise re-evaluate it in each lambda call."""
    return transform(array(value), body)[0]
