"""Extract the main text of web pages using content paths selected by majority vote per host.

When a page is scored in isolation, a long sidebar can outscore a short article. Sites reuse a few
templates, so each page votes for the tag and class path of its best container, and text is then
extracted from the winning path for its host. Votes are pre-aggregated before the shuffle, so a
host of any size emits only a few rows per task. Pages are shuffled only if there are too many
winning paths to broadcast.
"""

from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    lit,
    lower,
    make_valid_utf8,
    nullif,
    regexp_extract,
    sort_array,
    struct,
)

from cadencia.functions.columns import unique_column_name
from cadencia.llm.batches import BatchIterator, map_partial_counts, sanitize_text
from cadencia.llm.frames import materialize_lookup, materialize
from cadencia.llm.page_layout import PageLayout
from cadencia.operators.joins import lookup_join, with_group_totals

# Captures the host of a URL (scheme optional), excluding user info, port and a leading "www.".
HOST_PATTERN = (
    r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:\s]*)"
)

VOTE_SCHEMA = "host string, path_id long, path string, votes long, pages long"


def extract_host(url: Column) -> Column:
    """Return the lowercased host, or null if the URL is null or has no host."""
    return nullif(regexp_extract(lower(make_valid_utf8(url)), HOST_PATTERN, 1), lit(""))


def select_content_paths(
    pages: DataFrame, min_votes: int = 2, min_share: float = 0.001
) -> DataFrame:
    """Select the content paths for each `host` from the `url` and `html` of all its pages.

    Each row has the `path`, its `path_id`, the number of `pages` containing it, and the number on
    which it scores best (`votes`). A path is selected if it gets votes from a majority of the pages
    containing it, at least `min_votes` votes, and at least `min_share` of its host's votes, which
    bounds the number of paths per host. Pages without a host or without text are ignored.
    Duplicate rows each cast a vote.
    """
    pages_with_host = pages.select(
        extract_host(col("url")).alias("host"), sanitize_text("html")
    )
    vote_counts = materialize(
        map_partial_counts(
            pages_with_host.filter(col("host").isNotNull()),
            _count_path_votes,
            VOTE_SCHEMA,
        )
        .groupBy("host", "path_id")
        .agg(
            F.min("path").alias("path"),
            *[F.sum(name).alias(name) for name in ("votes", "pages")],
        )
        .filter(col("votes") > 0),
        "path-votes",
    )
    votes = col("votes")
    return (
        with_group_totals(vote_counts, ["host"], cast=F.sum("votes"))
        .filter((2 * votes > col("pages")) & (votes >= min_votes))
        .filter(votes >= min_share * col("cast"))
        .drop("cast")
    )


def extract_main_text(pages: DataFrame, paths: DataFrame | None = None) -> DataFrame:
    """Add `text`, each page's main content without menus, ads, comments or other boilerplate.

    `paths` is the output of `select_content_paths`, computed from `pages` by default. Of the paths
    a page contains, the one with the highest vote ratio is used, with ties broken by vote count.
    If none match, the page's own best container is used. Character references are decoded, and
    block boundaries and whitespace are collapsed to a single space.

    All rows and other columns are preserved, and empty input gives empty output. Null, empty and
    textless pages get an empty string, and a page without a URL is scored in isolation. Identical
    pages on the same host get identical text. Pages are never truncated.
    """
    paths = select_content_paths(pages) if paths is None else paths
    host_col = unique_column_name(pages, "_host")
    winners_col = unique_column_name(pages, "_winners")
    rank_key = struct(col("votes") / col("pages"), "votes", "path_id")
    ranked_path_ids = sort_array(collect_list(rank_key), asc=False)["path_id"]
    paths_by_host = paths.groupBy(col("host").alias(host_col)).agg(
        ranked_path_ids.alias(winners_col)
    )
    pages_with_host = pages.withColumn(host_col, extract_host(col("url")))
    return (
        lookup_join(
            pages_with_host, materialize_lookup(paths_by_host), [host_col], "left"
        )
        .withColumn(
            "text",
            arrow_udf(_extract_page_texts, "string")(
                sanitize_text("html"), winners_col
            ),
        )
        .drop(host_col, winners_col)
    )


def _count_path_votes(blocks: BatchIterator) -> BatchIterator:
    for block in blocks:
        vote_counts, page_counts, paths_by_id = Counter(), Counter(), {}
        for host, html in zip(block["host"].to_pylist(), block["text"].to_pylist()):
            layout = PageLayout(html)
            if best := layout.best_container():
                vote_counts[host, best.path] += 1
                paths_by_id[best.path] = best.spelled_path()
                page_counts.update(
                    {(host, container.path) for container in layout.containers()}
                )
        if page_counts:
            hosts, path_ids = zip(*page_counts)
            yield pa.record_batch(
                {
                    "host": hosts,
                    "path_id": path_ids,
                    "path": [paths_by_id.get(path_id) for path_id in path_ids],
                    "votes": [vote_counts[key] for key in page_counts],
                    "pages": list(page_counts.values()),
                }
            )


def _extract_page_texts(html: pa.Array, winners: pa.Array) -> pa.Array:
    return pa.array(
        map(_extract_page_text, html.to_pylist(), winners.to_pylist()), pa.string()
    )


def _extract_page_text(html: str, winners: list[int] | None) -> str:
    layout = PageLayout(html)
    page_path_ids = {container.path for container in layout.containers()}
    for path_id in winners or ():
        if path_id in page_path_ids:
            return layout.text_at(path_id)
    best = layout.best_container()
    return layout.text_at(best.path) if best else ""
