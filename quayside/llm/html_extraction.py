"""Main-text extraction from web pages using per-host voting on content paths.

Scoring a page in isolation is unreliable: a long sidebar or comment can outscore a short article.
Pages on the same host share a template, so each page votes for the tag-and-class path of its
top-scoring container. Spark aggregates the votes per host, and every page is then parsed again
using the paths selected for its host.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.html_outline import NUMBER_PATTERN, Outline
from quayside.llm.texts import map_text, sanitize_text
from quayside.operators.joins import lookup_join
from quayside.sources.storage import materialize

_HOST_PATTERN = r"\A(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//(?:[^/?#@]*+@)?([^/?#:]++)"


def host_of(url: Column) -> Column:
    """Return the lowercase host of a URL, or null if it has none."""
    return F.nullif(F.lower(F.regexp_extract(F.trim(url), _HOST_PATTERN, 1)), F.lit(""))


def select_content_paths(
    pages: DataFrame,
    url_column: str = "url",
    html_column: str = "html",
    min_share: float = 0.2,
    min_votes: int = 2,
) -> DataFrame:
    """Return each ``host`` with the ``paths`` that meet both ``min_share`` and ``min_votes``.

    Every page votes for its literal path and for a wildcard version with numbers replaced by *.
    Literal paths sort before wildcard paths, then by descending vote count, with ties broken by
    path. Votes are pre-aggregated within each task and only a host's top paths are collected, so
    large hosts do not cause skew.
    """

    def find_best_paths(htmls: pa.Array) -> pa.Array:
        best_containers = (Outline.parse(html).best() for html in htmls.to_pylist())
        return pa.array(
            [container and container.path for container in best_containers], pa.string()
        )

    host_pages = pages.select(host_of(pages[url_column]), pages[html_column]).toDF(
        "host", "html"
    )
    page_votes = host_pages.dropna(subset="host").select(
        "host", map_text(F.col("html"), "string", lambda: find_best_paths).alias("path")
    )
    vote_counts = materialize(page_votes.groupBy("host", "path").count()).dropna()
    host_totals = vote_counts.groupBy("host").agg(F.sum("count").alias("total"))
    path_variants = F.array_distinct(
        F.array("path", F.regexp_replace("path", NUMBER_PATTERN, "*"))
    )
    vote_rank = F.row_number().over(
        Window.partitionBy("host").orderBy(F.desc("count"), "path")
    )
    sort_key = F.struct(F.col("path").contains("*"), "place", "path")
    return (
        vote_counts.withColumn("path", F.explode(path_variants))
        .groupBy("host", "path")
        .agg(F.sum("count").alias("count"))
        .withColumn("place", vote_rank)
        .where(F.col("place") <= int(2 / min_share))
        .join(host_totals, "host")
        .where(
            F.col("count") >= F.greatest(F.lit(min_votes), min_share * F.col("total"))
        )
        .groupBy("host")
        .agg(F.sort_array(F.collect_list(sort_key))["path"].alias("paths"))
    )


def extract_main_text(
    pages: DataFrame,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    paths: DataFrame | None = None,
) -> DataFrame:
    """Return each page's id, URL, main ``text`` and the ``path`` it was extracted from.

    The text has one block per line, with character references decoded and whitespace collapsed.
    It is never truncated. ``paths`` is the output of ``select_content_paths``, computed from
    ``pages`` by default. If it is small enough to broadcast, the pages are never shuffled.

    A page with no usable URL, or with none of the selected paths, falls back to its top-scoring
    container. Null, empty and boilerplate-only pages produce empty text. Ids are passed through and
    may be null. Duplicate rows each vote and each produce a result. Empty input returns no rows.
    """
    paths = (
        select_content_paths(pages, url_column, html_column) if paths is None else paths
    )
    arrow_type = pa.struct([("text", pa.string()), ("path", pa.string())])

    @F.arrow_udf("struct<text: string, path: string>")
    def extract(htmls: pa.Array, path_lists: pa.Array) -> pa.Array:
        pairs = zip(htmls, path_lists.to_pylist(), strict=True)
        return pa.array(
            [
                extract_page_text(html.as_py(), host_paths or [])
                for html, host_paths in pairs
            ],
            arrow_type,
        )

    input_df = pages.select(id_column, url_column, html_column).toDF(
        "id", "url", "html"
    )
    return (
        lookup_join(input_df.withColumn("host", host_of(F.col("url"))), paths, ["host"])
        .select(
            "id", "url", extract(sanitize_text(F.col("html")), "paths").alias("found")
        )
        .select(F.col("id").alias(id_column), F.col("url").alias(url_column), "found.*")
    )


def extract_page_text(html: str, paths: Sequence[str]) -> tuple[str, str | None]:
    """Return ``(text, path)`` for the first of ``paths`` that yields non-empty text.

    Falls back to the top-scoring container if no path matches. If paths match but are all empty,
    the fallback applies only to an explicit ``article``; otherwise the page has no text.
    """
    outline = Outline.parse(html)
    matches = [(path, containers) for path in paths if (containers := outline.at(path))]
    for path, containers in matches:
        if text := outline.text(containers):
            return text, path
    best = outline.best()
    if best is None or (matches and best.landmark != "article"):
        return "", None
    return outline.text(outline.at(best.path)), best.path
