from pyspark.sql.functions import col

from riskloom.llm.boilerplate import extract_host, strip_boilerplate
from tests.llm.corpus import sort_by_id, documents
from tests.support import assert_rows, create_df

PAGE_SCHEMA = "doc_id long, source string, text string"


def test_boilerplate_is_detected_per_host(spark, either_size):
    small_host_pages = [(i, "small", f"menu\nown {i}\n\nmenu") for i in range(3)] + [
        (3, "small", "own 3")
    ]
    large_host_pages = [
        (10 + i, "large", f"menu\nbody {i}" if i < 5 else f"body {i}")
        for i in range(10)
    ]
    expected = [(i, "small", f"own {i}\n", 2) for i in range(3)] + [
        (3, "small", "own 3", 0)
    ]
    stripped_df = strip_boilerplate(
        create_df(spark, small_host_pages + large_host_pages, PAGE_SCHEMA), ratio=0.5
    )
    assert_rows(stripped_df, expected + [(*page, 0) for page in large_host_pages])


def test_keeps_lines_repeated_within_a_page_or_on_small_hosts(spark):
    pages = [(1, "a", "x\nx\nx\nx"), (2, "a", "x\ny")]
    assert_rows(
        strip_boilerplate(create_df(spark, pages, PAGE_SCHEMA)),
        [(*page, 0) for page in pages],
    )


def test_handles_null_id_host_and_text(spark):
    pages = [
        (None, None, "ad\none"),
        (None, None, "two\nad"),
        (7, None, "ad"),
        (7, None, "ad"),
        (8, None, None),
    ]
    expected = [
        (None, None, "one", 1),
        (None, None, "two", 1),
        (7, None, "", 1),
        (7, None, "", 1),
        (8, None, None, 0),
    ]
    assert_rows(strip_boilerplate(create_df(spark, pages, PAGE_SCHEMA)), expected)


def test_preserves_line_order_in_long_pages(spark):
    pages = [
        "\n".join(f"shared {line}\n{prefix} {line}" for line in range(30_000))
        for prefix in "abc"
    ]
    rows = sort_by_id(strip_boilerplate(documents(spark, pages)))
    assert [row.text for row in rows] == [
        "\n".join(page.split("\n")[1::2]) for page in pages
    ]


def test_updates_character_counts_after_stripping(spark):
    rows = sort_by_id(
        strip_boilerplate(documents(spark, [f"footer\npagé {i}" for i in range(3)]))
    )
    assert [(row.text, row.n_chars) for row in rows] == [
        (f"pagé {i}", 6) for i in range(3)
    ]


def test_extracts_host_from_url(spark):
    urls_df = create_df(
        spark,
        [("https://Blog.Example.org:8080/a?b#c",), ("not a url",), (None,)],
        "url string",
    )
    assert_rows(
        urls_df.select(extract_host(col("url"))),
        [("blog.example.org",), (None,), (None,)],
    )
