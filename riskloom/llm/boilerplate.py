"""Line deduplication by site-relative frequency, in built-in functions only.

Menus, footers and notices repeat across the pages of one site, however small that site is within the corpus.
A line is boilerplate on a host if more than a given share of that host's pages contain it. Lines travel as
64-bit hashes and are counted before each shuffle, so neither a hot host nor a hot line fills one task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    col,
    collect_set,
    count,
    get,
    inline,
    isnotnull,
    length,
    lit,
    lower,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_parse_url,
    when,
    xxhash64,
    zeroifnull,
)

from riskloom.llm.documents import WORD_PATTERN, let, lines
from riskloom.operators.keyed import broadcast_if_small, join_skew_safe
from riskloom.runtime import materialise_to_parquet

PAGE_RATIO_THRESHOLD = 0.02
MIN_PAGES = 3


def extract_host(url: Column) -> Column:
    """The lower-case host of a URL, or null if it has none."""
    return lower(try_parse_url(url, lit("HOST")))


def strip_boilerplate(
    docs: DataFrame,
    host: str = "source",
    ratio: float = PAGE_RATIO_THRESHOLD,
    min_pages: int = MIN_PAGES,
    count_as: str | None = "n_lines_dropped",
) -> DataFrame:
    """Every row with the boilerplate lines taken out of ``text``, and their number in the column ``count_as``.

    A line goes, wherever it stands on a host's pages, if over ``ratio`` of them contain it. It must also be on
    ``min_pages`` pages, or a host of two pages would lose everything. Lines are compared exactly, and blank
    ones stay. Every row is a page, repeated or not, whatever its ``doc_id``. Pages without a host form a
    site of their own, and a null text stays null. An ``n_chars`` column is brought up to date, one named
    like ``count_as`` replaced, and all others are kept; an empty table stays empty.
    """
    pages = docs.select(
        xxhash64(host).alias("host"), _page_key(host).alias("page"), "text"
    )
    placed = pages.select("host", "page", inline(_hash_lines(col("text"))))
    occurrences = materialise_to_parquet(placed.filter(isnotnull("line")))
    boilerplate = materialise_to_parquet(
        _find_frequent_lines(pages, occurrences, ratio, min_pages)
    )
    dropped = materialise_to_parquet(
        join_skew_safe(occurrences, boilerplate, ["host", "line"], "left_semi")
        .groupBy("page")
        .agg(collect_set("position").alias("dropped"))
    )
    rows = docs.select(_page_key(host).alias("page"), struct("*").alias("row"))
    text = col("row.text")
    positions = col("dropped")
    row = col("row").withField(
        "text", when(positions.isNull(), text).otherwise(_remove_lines(text, positions))
    )
    if count_as:
        row = row.withField(count_as, zeroifnull(array_size(positions)).cast("long"))
    stripped = (
        rows.join(broadcast_if_small(dropped), "page", "left")
        .select(row.alias("row"))
        .select("row.*")
    )
    return (
        stripped.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else stripped
    )


def _page_key(host: str) -> Column:
    """A key that rows share only if they also share their host and text, and so lose the same lines."""
    return struct(
        xxhash64("doc_id").alias("id"), xxhash64(host, "text").alias("content")
    )


def _find_frequent_lines(
    pages: DataFrame, occurrences: DataFrame, ratio: float, min_pages: int
) -> DataFrame:
    totals = materialise_to_parquet(
        pages.groupBy("host").agg(count("*").alias("host_pages"))
    )
    counts = (
        occurrences.filter("is_first")
        .groupBy("host", "line")
        .agg(count("*").alias("pages"))
    )
    repeated = materialise_to_parquet(counts.filter(col("pages") >= min_pages))
    shares = join_skew_safe(repeated, totals, ["host"])
    return shares.filter(col("pages") / col("host_pages") > ratio).select(
        "host", "line"
    )


def _hash_lines(text: Column) -> Column:
    """Each line's hash, null if it is blank, its position, and whether it is the first of its kind on the page."""

    def hashed(line: Column, position: Column) -> Column:
        return struct(
            when(line.rlike(WORD_PATTERN), xxhash64(line)).alias("line"),
            position.alias("position"),
        )

    def marked(ordered: Column) -> Column:
        def mark(own: Column, i: Column) -> Column:
            return own.withField(
                "is_first", ~own["line"].eqNullSafe(get(ordered, i - 1)["line"])
            )

        return transform(ordered, mark)

    return let(sort_array(transform(lines(text), hashed)), marked)


def _remove_lines(text: Column, positions: Column) -> Column:
    def others(every: Column) -> Column:
        kept = array_except(sequence(lit(0), size(every) - 1), positions)
        return array_join(transform(kept, lambda position: every[position]), "\n")

    return let(lines(text), others)
