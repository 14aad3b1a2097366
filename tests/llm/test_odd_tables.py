"""Test every operator on empty tables and on tables with nulls, duplicate rows and conflicting column names."""

import pytest
from pyspark.sql.functions import col, lit

from riskloom.llm import (
    boilerplate,
    bpe,
    decontamination,
    lm_scoring,
    quality,
    repeats,
    simhash,
    token_files,
    toxicity,
    unigram,
)
from riskloom.llm.documents import deduplicate_by_id
from riskloom.llm.tokenizing import ByteLevelTokenizer
from riskloom.runtime import create_work_dir
from tests.llm.corpus import DOCUMENT_SCHEMA, generate_text
from tests.support import assert_rows, create_df

CONFLICTING_COLUMN_NAMES = "row known document count host page line dropped start spans n score toxic token_ids node a.b".split()
ROWS = [
    *[(1, generate_text(1, 80), "xx", "site", 1)] * 2,
    (2, generate_text(2, 80), None, None, None),
    (2, None, "xx", "site", 1),
    (-3, None, None, None, None),
    (None, generate_text(4, 80), "xx", "site", 1),
    (None, None, None, None, None),
]
EVERY_ROW = [row[0] for row in ROWS]
EVERY_ID = [1, 2, -3]


def items(docs):
    return docs.select(
        col("doc_id").alias("item_id"), lit("absent").alias("text"), "count"
    )


def written_and_read(docs):
    output_dir = create_work_dir(docs.sparkSession)
    token_files.write_tokens(docs, output_dir, ByteLevelTokenizer.load())
    return token_files.read_tokens(docs.sparkSession, output_dir)


# Each entry holds the operator, its expected output IDs, and whether it preserves the input schema.
OPERATORS = {
    "quality": (quality.keep_good, [1, 1, 2, None], True),
    "boilerplate": (
        lambda docs: boilerplate.strip_boilerplate(docs, count_as=None),
        EVERY_ROW,
        True,
    ),
    "simhash": (simhash.keep_one_per_group, EVERY_ID, True),
    "decontamination": (
        lambda docs: decontamination.keep_uncontaminated(docs, items(docs)),
        EVERY_ID,
        True,
    ),
    "repeats": (repeats.remove_repeats, EVERY_ID, False),
    "bpe": (lambda docs: bpe.encode(docs, bpe.Vocabulary.load()), EVERY_ID, False),
    "unigram": (
        lambda docs: unigram.compute_unigram_scores(docs, docs),
        EVERY_ID,
        False,
    ),
    "context mixing": (
        lambda docs: lm_scoring.score(docs, lm_scoring.train(docs)),
        EVERY_ID,
        False,
    ),
    "toxicity": (
        lambda docs: toxicity.score(docs, toxicity.train(docs, docs)),
        EVERY_ID,
        False,
    ),
    "token files": (written_and_read, EVERY_ID, False),
}


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd", "empty"])
@pytest.mark.parametrize("name", OPERATORS)
def test_operators_handle_edge_case_and_empty_input(spark, name, rows):
    operator, expected_ids, preserves_schema = OPERATORS[name]
    docs = create_df(spark, rows, DOCUMENT_SCHEMA).withColumns(
        {column: col("doc_id") % 2 for column in CONFLICTING_COLUMN_NAMES}
    )
    result_df = operator(docs)
    assert_rows(
        [(row.doc_id,) for row in result_df.collect()],
        [(doc_id,) for doc_id in expected_ids] if rows else [],
    )
    assert not preserves_schema or result_df.dtypes == docs.dtypes


def test_deduplicate_by_id_keeps_row_with_max_text(spark):
    assert_rows(
        deduplicate_by_id(create_df(spark, ROWS, DOCUMENT_SCHEMA)),
        [ROWS[0], ROWS[2], ROWS[4]],
    )
