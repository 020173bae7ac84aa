"""Per-host boilerplate line removal using only DataFrame functions.

Line frequency is computed per host: a menu on most pages of a small site is removed, while a
sentence that appears once on each of many sites is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_intersect,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    count_distinct,
    explode,
    lit,
    named_struct,
    split,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from feedbackmart.llm.tables import stored, unique_column_name

MAX_RATIO = 0.02
MIN_PAGES = 5

_TRIM_CHARS = " \t\r"


def find_boilerplate_lines(
    pages_df: DataFrame,
    host: Column | str,
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Find lines that appear on more than ``max_ratio`` of a host's pages.

    Returns ``(host, line_hash, pages, host_pages)``. A line must also appear on at least
    ``min_pages`` pages, which avoids false positives on small sites. Lines count once per page and
    identical pages count once, so duplicate pages are not mistaken for boilerplate. Null hosts form
    one group, and null texts are ignored. Only hashes are shuffled, not text.
    """
    if not 0 < max_ratio <= 1:
        raise ValueError("max_ratio must be above 0 and at most 1")
    texts_df = pages_df.filter(col("text").isNotNull()).select(
        _null_safe_host_key(host).alias("site"), xxhash64("text").alias("page"), "text"
    )
    # Append a null sentinel to every page; its count gives the host's total page count.
    line_hashes = array_append(transform(split("text", "\n"), _line_hash), lit(None))
    line_counts_df = stored(
        texts_df.select("site", "page", explode(line_hashes).alias("line_hash"))
        .groupBy("site", "line_hash")
        .agg(count_distinct("page").alias("pages"))
        .filter(col("pages") >= min_pages),
        "line-counts",
    )
    is_total = col("line_hash").isNull()
    host_totals_df = line_counts_df.filter(is_total).select(
        "site", col("pages").alias("host_pages")
    )
    return (
        line_counts_df.filter(~is_total)
        .join(host_totals_df, "site")
        .filter(col("pages") / col("host_pages") > max_ratio)
        .select("site.host", "line_hash", "pages", "host_pages")
    )


def remove_boilerplate(
    pages_df: DataFrame,
    host: Column | str,
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Remove the lines found by :func:`find_boilerplate_lines` from ``text``.

    Adds ``n_lines`` (before removal) and ``n_dropped``. Lines are split on LF and trimmed for
    comparison. Blank lines and lines exactly at ``max_ratio`` are kept. No rows are dropped; the
    text is empty if all lines are removed. Null text stays null and has zero lines; empty text has
    one. Pages are not truncated, and duplicate rows get the same result. Other columns pass through
    unless they share a name with an output column. Empty input produces empty output.

    A host has fewer boilerplate hashes than its average lines per page divided by ``max_ratio``.
    No text is shuffled while the hash lists fit within the session's broadcast threshold; above
    it, adaptive query execution splits the skewed partitions of large hosts.
    """
    host_col, hashes_col, lines_col, clean_lines_col = (
        unique_column_name(pages_df, n) for n in ("site", "listed", "lines", "kept")
    )
    boilerplate_df = stored(
        find_boilerplate_lines(pages_df, host, max_ratio, min_pages)
        .groupBy(_null_safe_host_key("host").alias(host_col))
        .agg(collect_list("line_hash").alias(hashes_col)),
        "boilerplate",
    )
    matched_hashes = array_intersect(hashes_col, transform(lines_col, _line_hash))

    def should_keep_line(line: Column) -> Column:
        return ~coalesce(array_contains(hashes_col, _line_hash(line)), lit(False))

    output_columns = {
        "text": array_join(clean_lines_col, "\n"),
        "n_lines": zeroifnull(array_size(lines_col)).cast("long"),
        "n_dropped": zeroifnull(
            array_size(lines_col) - array_size(clean_lines_col)
        ).cast("long"),
    }
    return (
        pages_df.join(
            boilerplate_df,
            _null_safe_host_key(host) == boilerplate_df[host_col],
            "left",
        )
        .withColumn(lines_col, split("text", "\n"))
        .withColumn(hashes_col, matched_hashes)
        .withColumn(
            clean_lines_col,
            when(
                array_size(hashes_col) > 0, F.filter(lines_col, should_keep_line)
            ).otherwise(col(lines_col)),
        )
        .withColumns(output_columns)
        .drop(host_col, hashes_col, lines_col, clean_lines_col)
    )


def _null_safe_host_key(host: Column | str) -> Column:
    """Wrap the host in a struct to get a null-safe join key."""
    return named_struct(lit("host"), host)


def _line_hash(line: Column) -> Column:
    trimmed = btrim(line, lit(_TRIM_CHARS))
    return when(trimmed != "", xxhash64(trimmed))
