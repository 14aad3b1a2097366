import pytest

from riskloom import cli
from riskloom.llm import jobs, token_files
from riskloom.sources.data_folder import get_table_path


@pytest.mark.parametrize("job", jobs.JOBS, ids=lambda job: job.__name__)
def test_every_command_has_help(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main(
            [job.__name__.replace("_", "-"), "--help"], cli.build_parser(jobs.JOBS)
        )
    assert "--output" in capsys.readouterr().out


def test_converts_pages_to_token_shards(spark, tiny, tmp_path):
    texts_df = jobs.extract_text(
        spark, get_table_path(tiny, "pages"), f"{tmp_path}/texts"
    )
    texts_df.withColumnRenamed("page_id", "doc_id").write.parquet(
        f"{tmp_path}/documents"
    )
    jobs.write_token_shards(spark, f"{tmp_path}/documents", f"{tmp_path}/tokens")
    assert (
        token_files.read_tokens(spark, f"{tmp_path}/tokens")
        .filter("n_tokens > 1")
        .count()
        == texts_df.count()
        > 0
    )
