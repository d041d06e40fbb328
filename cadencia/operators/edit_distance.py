"""Fuzzy join on edit distance, using prefix filtering to avoid comparing all pairs.

One edit changes at most q of a text's q-grams. Under a global q-gram ordering, two texts within k
edits therefore share one of their first q * k + 1 q-grams (Chaudhuri et al., "A Primitive Operator
for Similarity Joins in Data Cleaning", 2006). The ordering is by ascending frequency, so a word
common to most texts does not generate candidate pairs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    count,
    explode,
    greatest,
    levenshtein,
    lit,
    sequence,
    sha2,
    split,
    transform,
    unhex,
    xxhash64,
)

from cadencia.functions.columns import bind_once
from cadencia.operators.joins import lookup_join, with_group_totals
from cadencia.operators.ranking import top_k_per_group
from cadencia.session import truncate_lineage


def edit_distance_join(
    probes: DataFrame, targets: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Return distinct `probe`, `target` pairs within `max_edits` and their Levenshtein `distance`.

    Both inputs must have a single string column; nulls never match. Distance is measured in code
    points and must also be less than half the length of the longer text, since otherwise all very
    short texts would match each other. Every qualifying pair is returned.
    """
    texts = probes.toDF("text").withColumn("is_probe", lit(True))
    texts = texts.union(targets.toDF("text").withColumn("is_probe", lit(False)))
    rare_ngrams = truncate_lineage(
        _select_rarest_ngrams(texts.filter(F.length("text") > 0).distinct(), max_edits)
    )
    length = F.length("text")
    candidate_lengths = explode(sequence(length - max_edits, length + max_edits))
    probe_ngrams = rare_ngrams.filter("is_probe").select(
        "text", "gram", candidate_lengths
    )
    target_ngrams = rare_ngrams.filter("NOT is_probe").select("text", "gram", length)
    join_keys = ["gram", "length"]
    distance = col("distance")
    max_length = greatest(F.length("probe"), F.length("target"))
    return (
        lookup_join(
            probe_ngrams.toDF("probe", *join_keys),
            target_ngrams.toDF("target", *join_keys),
            join_keys,
        )
        .select(
            "probe",
            "target",
            levenshtein("probe", "target", max_edits).alias("distance"),
        )
        .filter((distance >= 0) & (2 * distance < max_length))
        .distinct()
    )


def _select_rarest_ngrams(texts: DataFrame, max_edits: int) -> DataFrame:
    # These sizes guarantee a shared n-gram between texts that differ in under half their length.
    size = 3 if max_edits <= 2 else 2
    # There is about one n-gram per character, so shuffle a digest with each instead of the text.
    hashed_texts = texts.withColumn("digest", unhex(sha2("text", 256)))
    ngrams = hashed_texts.select(
        "digest", "is_probe", explode(_hash_padded_ngrams(col("text"), size))
    )
    text_keys = ["digest", "is_probe"]
    ngram_counts = with_group_totals(
        ngrams.toDF(*text_keys, "gram"), ["gram"], holders=count("*")
    )
    return top_k_per_group(
        ngram_counts, text_keys, ["holders", "gram"], size * max_edits + 1
    ).join(hashed_texts, text_keys)


def _hash_padded_ngrams(text: Column, size: int) -> Column:
    """Return the distinct hashes of all n-grams of `size` code points, space-padding both ends."""

    def hash_ngrams(characters: Column) -> Column:
        starts = sequence(lit(1), F.size(characters) - size + 1)
        return transform(
            starts, lambda start: xxhash64(F.slice(characters, start, size))
        )

    padding = lit(" " * (size - 1))
    return array_distinct(
        bind_once(split(concat(padding, text, padding), ""), hash_ngrams)
    )
