import hashlib
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col

import corpus_pipeline
from riskloom.llm import bpe, queries, queries_sql
from tests.llm.corpus import EDGE_CASE_TEXTS, sort_by_id, documents, generate_text
from tests.support import assert_matches_sql, create_df


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def write_test_data(spark, data_dir, texts: list, benchmark_texts: list[str]) -> str:
    documents(spark, texts).write.parquet(f"{data_dir}/documents.parquet")
    create_df(
        spark, enumerate(benchmark_texts), "item_id long, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    "name",
    ["quality_verdicts", "benchmark_contamination", "documents_without_boilerplate"],
)
def test_queries_match_reference_sql(spark, tiny, tmp_path, name):
    for data_dir in (
        tiny,
        write_test_data(spark, tmp_path, EDGE_CASE_TEXTS * 3, EDGE_CASE_TEXTS),
    ):
        assert_matches_sql(
            getattr(queries, name)(spark, data_dir),
            getattr(queries_sql, name.upper()),
            data_dir,
        )


@pytest.mark.parametrize(
    "query", [queries.quality_verdicts, queries.documents_without_boilerplate]
)
def test_quality_rules_and_line_dedup_use_no_python_udfs(spark, tiny, query, capsys):
    query(spark, tiny).explain()
    plan = capsys.readouterr().out
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas", "ExistingRDD")
    )


def test_tokenizer_query_checksums_match_reference_encoding(spark, tiny):
    texts = [
        row.text for row in sort_by_id(queries.read_table(spark, tiny, "documents"))
    ]
    encoded = bpe.Vocabulary.load().encoder.encode_ordinary_batch(texts)
    digests = [
        (len(ids), sha256(" ".join(map(str, ids))), sha256(text))
        for ids, text in zip(encoded, texts)
    ]
    assert [row[1:] for row in sort_by_id(queries.bpe_digests(spark, tiny))] == digests
    checksums = [zlib.crc32(np.array([*ids, 0], "<u4")) for ids in encoded]
    assert [
        row.ids_crc32 for row in sort_by_id(queries.token_file_index(spark, tiny))
    ] == checksums


def test_held_out_documents_are_excluded_from_training(spark, tiny):
    rows = queries.language_model_scores(spark, tiny).collect()
    assert [row.held_out for row in rows] == [
        zlib.crc32(str(row.doc_id).encode()) % 10 == 0 for row in rows
    ]
    assert {row.train_tokens for row in rows} == {
        sum(row.n_tokens for row in rows if not row.held_out)
    }
    assert {row.held_out for row in rows if row.n_known < row.n_tokens} == {True}
    assert all(row.score < 0 for row in rows)


def test_page_texts_keep_content_and_drop_code_and_markup(spark, tiny):
    texts_df = queries.page_texts(spark, tiny)
    assert texts_df.where(
        col("text").rlike(r"track\(|margin:|<p>|&amp;") | ~col("text").contains("©")
    ).isEmpty()


def test_pipeline_applies_every_stage(spark, tmp_path):
    benchmark_text = generate_text(100, 30)
    clean_texts = [generate_text(seed, 300) for seed in range(4)]
    texts = [
        *(f"Accept all cookies\n{text}" for text in clean_texts),
        clean_texts[0].replace(" ", "  "),
        f"{generate_text(5, 100)} {benchmark_text} {generate_text(6, 100)}",
        "### ".join(generate_text(7, 100).split()),
        *EDGE_CASE_TEXTS,
    ]
    rows = sort_by_id(
        corpus_pipeline.run(
            spark, write_test_data(spark, tmp_path, texts, [benchmark_text])
        )
    )
    assert [(row.doc_id, row.decoded_sha256) for row in rows] == list(
        enumerate(map(sha256, clean_texts))
    )
    assert [
        row.token_ids for row in rows
    ] == bpe.Vocabulary.load().encoder.encode_ordinary_batch(clean_texts)


def test_pipeline_output_is_empty_when_all_documents_are_filtered(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_test_data(spark, tmp_path, EDGE_CASE_TEXTS, [])
    ).isEmpty()
