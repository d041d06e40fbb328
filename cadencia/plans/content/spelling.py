"""Detect likely typos in titles and countries, and suggest corrections by fuzzy matching."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc_nulls_last,
    lower,
    row_number,
    struct,
    trim,
)

from cadencia.operators.edit_distance import edit_distance_join
from cadencia.operators.joins import broadcast_if_small, lookup_join
from cadencia.plans.content.catalog import catalog_titles
from cadencia.session import truncate_lineage

TITLE, COUNTRY = "video_name", "user_country"


def spelling_matches(
    plays: DataFrame, catalog: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Match each suspect `spelling` in the plays to every `candidate` within `max_edits` edits.

    Titles missing from the catalog are compared with catalog titles, and countries with those
    that have more plays. Edit distance ignores case and surrounding spaces, but not accents.
    `place` ranks a spelling's candidates by distance, then by descending play count.

    No corrections are applied. False positives such as "Class 12" and "Class 13" also match, so
    review the rows manually before passing them to `apply_spelling_corrections`.
    """
    value_counts = truncate_lineage(
        plays.unpivot([], [TITLE, COUNTRY], "column_name", "text")
        .filter(col("text").isNotNull())
        .groupBy("column_name", "text")
        .agg(count("*").alias("plays"))
    )
    title_counts, country_counts = (
        value_counts.filter(col("column_name") == x) for x in (TITLE, COUNTRY)
    )
    known_titles = catalog_titles(catalog).toDF("text")
    unmatched_titles = title_counts.join(known_titles, "text", "left_anti")
    title_matches = _find_fuzzy_matches(
        unmatched_titles, known_titles.join(title_counts, "text", "left"), max_edits
    )
    country_matches = _find_fuzzy_matches(
        country_counts, country_counts, max_edits
    ).filter("candidate_plays > plays")
    rank_window = Window.partitionBy("column_name", "spelling").orderBy(
        "distance", desc_nulls_last("candidate_plays"), "candidate"
    )
    rank = row_number().over(rank_window).alias("place")
    matches = title_matches.unionByName(country_matches)
    return matches.select(
        "column_name", "spelling", "candidate", "distance", rank, "plays"
    )


def apply_spelling_corrections(plays: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return all plays with `corrections`, the accepted rows of `spelling_matches`, applied.

    If a spelling has several accepted candidates, the top-ranked one is used. Corrections are not
    transitive, so accept the final spelling rather than another misspelling.
    """
    best_candidate = F.min(struct("place", "candidate"))["candidate"].alias("_correct")
    for col_name in (TITLE, COUNTRY):
        grouped = corrections.filter(col("column_name") == col_name).groupBy(
            col("spelling").alias(col_name)
        )
        plays = lookup_join(
            plays, broadcast_if_small(grouped.agg(best_candidate)), [col_name], "left"
        )
        plays = plays.withColumn(col_name, coalesce("_correct", col_name)).drop(
            "_correct"
        )
    return plays


def _normalize_text() -> Column:
    return lower(trim("text"))


def _find_fuzzy_matches(
    spellings: DataFrame, candidates: DataFrame, max_edits: int
) -> DataFrame:
    spellings = spellings.select(
        _normalize_text().alias("probe"),
        col("text").alias("spelling"),
        "column_name",
        "plays",
    )
    candidates = candidates.select(_normalize_text(), "text", "plays").toDF(
        "target", "candidate", "candidate_plays"
    )
    pairs = edit_distance_join(
        spellings.select("probe"), candidates.select("target"), max_edits
    )
    return lookup_join(lookup_join(pairs, spellings, ["probe"]), candidates, ["target"])
