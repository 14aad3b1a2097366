"""Test task retries, as after executor loss. Output and side effects of a failed attempt must not affect the result."""

import pytest
from pyspark import TaskContext

import corpus_pipeline
from riskloom.llm import queries
from tests.support import assert_rows


@pytest.mark.parametrize(
    "query", [queries.repeated_passages, queries.token_file_index, corpus_pipeline.run]
)
def test_results_are_unchanged_when_every_python_task_is_retried(
    spark, tiny, tmp_path, monkeypatch, query
):
    baseline_df = query(spark, tiny)
    expected = baseline_df.collect()
    original_map_in_arrow = type(baseline_df).mapInArrow

    def flaky_map_in_arrow(df, func, schema):
        def fail_first_attempt(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                (tmp_path / "lost").touch()
                raise RuntimeError("lost by the test")

        return original_map_in_arrow(df, fail_first_attempt, schema)

    monkeypatch.setattr(type(baseline_df), "mapInArrow", flaky_map_in_arrow)
    assert_rows(query(spark, tiny), expected)
    assert (tmp_path / "lost").exists()
