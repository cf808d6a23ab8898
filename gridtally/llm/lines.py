"""Remove the lines that a site repeats on many of its pages, with built-in functions only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    posexplode,
    sequence,
    split,
    transform,
    when,
    xxhash64,
)

from gridtally.llm.batches import unique_column_name
from gridtally.llm.groups import join_annotations
from gridtally.scratch import materialize_lookup
from gridtally.session import configure

_PADDING = " \t\v\f\r"


def drop_boilerplate_lines(
    pages: DataFrame,
    site: Column,
    *,
    ratio: float = 0.02,
    min_pages: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop from each text the lines found on more than `ratio` of its site's pages.

    `site` is a column such as a source's name, or `urls.host_of(url)`. A line must also be on at
    least `min_pages` pages, so that a small site keeps its text. Lines end at a line feed and are
    compared without the white space around them; blank lines always stay.

    Every row is returned, with its text cleaned and with `n_lines` and `n_dropped_lines` added.
    Each row is a page of its own, even if it repeats another or has a null id, and pages without a
    site form one site. A null text stays null and has no lines. A text of nothing but boilerplate
    becomes empty.
    """
    configure(pages.sparkSession)
    page_key = {"id": col(id_column), "content": xxhash64(site, text_column)}
    located = pages.select(
        site.alias("site"),
        _split_lines(text_column).alias("lines"),
        *[value.alias(name) for name, value in page_key.items()],
    )
    boilerplate = materialize_lookup(_find_frequent_lines(located, ratio, min_pages))
    drops = (
        located.select("site", *page_key, posexplode("lines").alias("place", "line"))
        .withColumn("line_key", _line_key(col("line")))
        .drop("site", "line")
        .join(boilerplate, "line_key", "left_semi")
        .groupBy(*page_key)
        .agg(collect_set("place").alias("places"))
    )

    marked, drop = join_annotations(pages, drops, page_key)
    lines = unique_column_name(marked, "lines")
    places = col(drop)["places"]
    kept_places = array_except(sequence(lit(0), array_size(lines) - 1), places)
    kept_text = array_join(
        transform(kept_places, lambda place: col(lines)[place]), "\n"
    )
    results = {
        text_column: when(places.isNull(), col(text_column)).otherwise(kept_text),
        "n_lines": coalesce(array_size(lines), lit(0)).cast("long"),
        "n_dropped_lines": coalesce(array_size(places), lit(0)).cast("long"),
    }
    return (
        marked.withColumn(lines, _split_lines(text_column))
        .withColumns(results)
        .drop(lines, drop)
    )


def _find_frequent_lines(pages: DataFrame, ratio: float, min_pages: int) -> DataFrame:
    """The keys of the boilerplate lines.

    Both counts are summed before their shuffles. The totals are stored, so that they are either
    broadcast or joined in a way that lets adaptive execution split a large site.
    """
    site_key = xxhash64("site").alias("site_key")
    totals = materialize_lookup(
        pages.groupBy(site_key).agg(count("*").alias("site_pages"))
    )
    on_page = array_distinct(transform("lines", _line_key))
    counts = (
        pages.select(site_key, explode(on_page).alias("line_key"))
        .filter(col("line_key").isNotNull())
        .groupBy("site_key", "line_key")
        .agg(count("*").alias("line_pages"))
        .filter(col("line_pages") >= min_pages)
    )
    is_frequent = col("line_pages") / col("site_pages") > ratio
    return counts.join(totals, "site_key").filter(is_frequent).select("line_key")


def _split_lines(text_column: str) -> Column:
    return split(text_column, "\n")


def _line_key(line: Column) -> Column:
    """A hash of the site and the line, which spreads a large site over all tasks; null if blank."""
    trimmed = btrim(line, lit(_PADDING))
    return when(trimmed != "", xxhash64("site", trimmed))
