"""Remove boilerplate lines that repeat across many pages of the same host."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.columns import ColumnOrName, as_column
from cohortlens.llm.frames import join_lookup, unique_column_name
from cohortlens.storage import materialize

MAX_RATIO = 0.02
MIN_PAGES = 3
_WHITESPACE_CHARS = " \t\x0b\x0c\r"


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(_WHITESPACE_CHARS)))


def _sorted_array_contains(sorted_array: Column, value: Column) -> Column:
    """Check membership in a sorted, non-empty array. Uses binary search, as both pages and arrays can be long."""

    def search_step(index: Column, bit: Column) -> Column:
        next_index = index + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(F.get(sorted_array, next_index) <= value, next_index).otherwise(
            index
        )

    bits = F.sequence(F.log2(F.size(sorted_array)).cast("int"), F.lit(0))
    return F.get(sorted_array, F.aggregate(bits, F.lit(0), search_step)) == value


def find_boilerplate_lines(
    pages: DataFrame,
    host: ColumnOrName,
    text_col: str = "text",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
    copies_count_once: bool = False,
) -> DataFrame:
    """Return ``(host, line_hash, pages, host_pages)`` for each line on more than ``max_ratio`` of a host's pages.

    Only 64-bit hashes are shuffled. Counts are partially aggregated per task and keyed by both host and
    line, so neither a large host nor a very common line causes skew.
    """
    if not 0 < max_ratio <= 1:
        raise ValueError("max_ratio must be above 0 and at most 1")
    host_pages = pages.select(
        as_column(host).alias("host"), F.col(text_col).alias("text")
    ).dropna(subset="host")
    hashes = F.array_distinct(F.transform(F.split("text", "\n"), _line_hash))
    if copies_count_once:
        host_pages = host_pages.select("host", hashes.alias("hashes")).distinct()
        hashes = F.col("hashes")
    line_counts = (
        host_pages.select("host", F.explode(hashes).alias("line_hash"))
        .filter(F.col("line_hash") != _line_hash(F.lit("")))
        .groupBy("host", "line_hash")
        .agg(F.count("*").alias("pages"))
        .filter(F.col("pages") >= min_pages)
    )
    host_totals = host_pages.groupBy("host").agg(F.count("*").alias("host_pages"))
    return line_counts.join(host_totals, "host").filter(
        F.col("pages") / F.col("host_pages") > max_ratio
    )


def drop_boilerplate_lines(
    pages: DataFrame,
    host: ColumnOrName,
    text_col: str = "text",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
    count_col: str = "n_lines_dropped",
    copies_count_once: bool = False,
) -> DataFrame:
    """Remove each host's boilerplate lines from its pages and record the number removed in ``count_col``.

    A line is boilerplate if it appears on strictly more than ``max_ratio`` of the host's pages and on at
    least ``min_pages`` pages. The minimum protects the content of small sites.
    ``host`` is a column or an expression such as ``url_host("url")``. Lines are split on LF and trimmed
    of whitespace for comparison; retained lines keep their original content and order.

    Each row is one page: duplicate rows are all counted and returned, while a line repeated within a
    page counts once. Blank lines are always retained. Pages with a null host are unchanged. Null text
    stays null, and a page containing only boilerplate becomes empty. There is no limit on text length.

    With ``copies_count_once``, a host's pages with the same lines are deduplicated for both the line counts
    and the page total, so a text does not become boilerplate merely because it was fetched many times.

    The number of boilerplate hashes per host is at most its mean lines per page divided by ``max_ratio``,
    regardless of page count. They are joined to the pages as one array, so texts are never exploded and regrouped.
    """
    boilerplate_lines = find_boilerplate_lines(
        pages, host, text_col, max_ratio, min_pages, copies_count_once
    )
    hashes_by_host = materialize(
        boilerplate_lines.groupBy("host").agg(
            F.sort_array(F.collect_list("line_hash")).alias("line_hashes")
        )
    )
    joined, hashes_col = join_lookup(pages, as_column(host), hashes_by_host)
    before_col = unique_column_name(pages, "lines_before")
    after_col = unique_column_name(pages, "lines_after")

    def should_keep(line: Column) -> Column:
        # Wrap the hash in a single-element array so it is computed once, not at every binary search step.
        return F.col(hashes_col).isNull() | ~F.exists(
            F.array(_line_hash(line)),
            lambda line_hash: _sorted_array_contains(F.col(hashes_col), line_hash),
        )

    dropped_count = F.coalesce(
        F.array_size(before_col) - F.array_size(after_col), F.lit(0)
    ).cast("long")
    return (
        joined.withColumn(before_col, F.split(text_col, "\n"))
        .withColumn(after_col, F.filter(before_col, should_keep))
        .withColumns(
            {text_col: F.array_join(after_col, "\n"), count_col: dropped_count}
        )
        .drop(hashes_col, before_col, after_col)
    )
