"""Remove boilerplate lines (menus, footers, notices) repeated across a site's pages. Uses only Spark expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode_outer,
    expr,
    lit,
    lower,
    posexplode_outer,
    regexp_replace,
    split,
    transform,
    try_parse_url,
    when,
    xxhash64,
)

from civiclake.llm.documents import DOC_KEY, join_on_doc_key
from civiclake.operators.joins import null_safe_join
from civiclake.scratch import spill

_TRIM_CHARS = " \t\r"


def url_host(url: Column) -> Column:
    """Return the lowercase host of a URL without a leading "www.", or null if the URL has no host."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")


def drop_boilerplate_lines(
    documents: DataFrame,
    host: str = "source",
    max_ratio: float = 0.02,
    min_pages: int = 5,
) -> DataFrame:
    """Remove from `text` every line that appears on more than `max_ratio` of its host's pages.

    Adds `n_lines` and `n_dropped_lines`. A line must also appear on at least `min_pages` pages, so that small sites
    keep their content. Lines are split on line feeds and trimmed before comparison. Blank lines are always kept.

    Pages are deduplicated by text within each host, so crawling an article many times does not make it boilerplate.
    A line counts once per page and is kept if its ratio equals `max_ratio`. Rows with a null host are treated as one
    site. A null text stays null, has zero lines and does not count as a page; an empty text is a page with one blank
    line. Texts are never truncated. Null IDs are preserved, existing columns with the same names as the added ones
    are overwritten, and empty input produces empty output.
    """
    hashed_df = documents.filter(col("text").isNotNull()).select(
        "doc_id",
        xxhash64("text").alias("text_hash"),
        col(host).alias("host"),
        transform(_split_lines(), _line_hash).alias("lines"),
    )
    # Materialize the hashes: they are much smaller than the text and are read three times.
    pages_df, _ = spill(hashed_df)
    lines_df = pages_df.select(
        *DOC_KEY, "host", posexplode_outer("lines").alias("position", "line")
    ).dropna(subset="line")
    dropped_positions_df = (
        null_safe_join(
            lines_df,
            _find_boilerplate_lines(pages_df, max_ratio, min_pages),
            ["line", "host"],
        )
        .groupBy(*DOC_KEY, col("host").alias(host))
        .agg(collect_set("position").alias("n_dropped_lines"))
    )
    # `n_lines` and `n_dropped_lines` temporarily hold arrays; the final step replaces them with their sizes.
    joined_df = join_on_doc_key(
        documents, dropped_positions_df, also_on=[host]
    ).withColumns(
        {
            "n_lines": _split_lines(),
            "n_dropped_lines": coalesce("n_dropped_lines", array()),
        }
    )
    retained_lines_sql = "transform(array_except(sequence(0, array_size(n_lines) - 1), n_dropped_lines), place -> n_lines[place])"
    return joined_df.withColumns(
        {
            "text": array_join(expr(retained_lines_sql), "\n"),
            "n_lines": coalesce(array_size("n_lines"), lit(0)),
            "n_dropped_lines": array_size("n_dropped_lines"),
        }
    )


def _split_lines() -> Column:
    return split("text", "\n")


def _line_hash(line: Column) -> Column:
    """Hash a trimmed line, or return null if it is blank. Counting and joining on hashes avoids shuffling the text."""
    trimmed = btrim(line, lit(_TRIM_CHARS))
    return when(trimmed != "", xxhash64(trimmed))


def _find_boilerplate_lines(
    pages_df: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return the (`host`, `line`) pairs to drop. Both counts use partial aggregation, so large hosts cause no skew."""
    host_counts_df = pages_df.groupBy("host").agg(
        count_distinct("text_hash").alias("host_pages")
    )
    frequent_lines_df = (
        pages_df.drop("doc_id")
        .distinct()
        .select("host", explode_outer(array_distinct("lines")).alias("line"))
        .dropna(subset="line")
        .groupBy("host", "line")
        .agg(count("*").alias("line_pages"))
        .filter(col("line_pages") >= min_pages)
    )
    line_stats_df = null_safe_join(frequent_lines_df, host_counts_df, ["host"])
    return line_stats_df.filter(
        col("line_pages") / col("host_pages") > max_ratio
    ).select("host", "line")
