"""Near-duplicate document detection using 64-bit SimHash fingerprints (Charikar, 2002).

Fingerprints within Hamming distance k are found using deletion variants. When split into
k // 2 + 1 segments, any such pair has a segment that differs in at most one bit. Each segment value
is indexed by its single-wildcard variants, and an equi-join on the variants pairs values that are
one bit apart. Candidate fingerprints with equal or paired values are then verified.

Skew is reduced at each stage without losing matches. Identical fingerprints are deduplicated
first. Variants are built from distinct segment values, so at most two values share a variant.
Fingerprints with the same segment value are compared only if a subset of their other bits matches.

Spark estimates an exploded table to be as small as its source, and would collect dozens of variants
per fingerprint on the driver to broadcast them. These joins therefore use a sort-merge hint.
"""

from functools import reduce
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bitwise_not,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    posexplode,
    struct,
    when,
)

from cadencia.functions.columns import unique_column_name
from cadencia.llm.batches import with_text_columns
from cadencia.llm.frames import materialize_lookup, document_key, materialize
from cadencia.llm.texts import hash_shingles
from cadencia.operators.graphs import connected_components
from cadencia.operators.joins import lookup_join

FINGERPRINT_BITS = 64


def with_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add a `fingerprint` column with the SimHash of the full text, as a signed long.

    A bit is set if it is set in over half of the XXH64 hashes of the text's shingles, including
    duplicates. Words are split on ASCII whitespace, with A to Z lowercased. A text shorter than
    `shingle_words` is a single shingle. A text that is null or has no words has fingerprint 0.
    """
    return with_text_columns(
        docs,
        lambda texts: {"fingerprint": _compute_fingerprints(texts, shingle_words)},
        "fingerprint long",
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return the `doc_id`, `fingerprint` and `component_id` of every input row.

    `component_id` is the smallest id reachable through fingerprints at most `max_distance` bits
    apart, and is null only if all those ids are null. Texts without words are matched like any
    others. Duplicate rows are preserved, empty input returns no rows, and other columns are ignored.
    """
    groups = _assign_duplicate_groups(docs, shingle_words, max_distance)
    return groups.select(
        "doc.doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep only the row with the smallest id in each group from `find_near_duplicate_groups`.

    Null ids sort last, and ties are broken by a hash of the text. Exact duplicates keep one copy.
    """
    key_col = unique_column_name(docs, "_doc")
    keep_col = unique_column_name(docs, "_stays")
    duplicate_keys = materialize_lookup(
        _assign_duplicate_groups(docs, shingle_words, max_distance)
        .groupBy(
            col("doc").alias(key_col), (col("doc") == col("first")).alias(keep_col)
        )
        .count()
        .filter(~col(keep_col) | (col("count") > 1))
        .drop("count")
    )
    keyed_docs = docs.withColumn(key_col, document_key())
    unique_docs = keyed_docs.join(duplicate_keys, key_col, "left_anti")
    deduplicated_docs = keyed_docs.join(
        duplicate_keys.filter(keep_col), key_col, "left_semi"
    ).dropDuplicates([key_col])
    return unique_docs.union(deduplicated_docs).drop(key_col)


def find_similar_fingerprints(
    fingerprints: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Return pairs (`one`, `other`) of distinct fingerprints at most `max_distance` bits apart.

    Each pair appears at most once per segment, in either order.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS // 4:
        raise ValueError(f"max_distance must be from 0 to {FINGERPRINT_BITS // 4 - 1}.")
    num_segments = max_distance // 2 + 1
    bounds = [
        FINGERPRINT_BITS * index // num_segments for index in range(num_segments + 1)
    ]
    segment_masks = array(*[_bit_mask(range(*segment)) for segment in pairwise(bounds)])
    segment_rows = fingerprints.select(
        "fingerprint", explode(segment_masks).alias("segment")
    ).withColumn("value", col("fingerprint").bitwiseAND(col("segment")))
    neighbours = _find_one_bit_neighbours(
        segment_rows.select("segment", "value").distinct()
    )
    neighbour_probes = lookup_join(
        segment_rows, neighbours.hint("merge"), ["segment", "value"]
    ).select("fingerprint", "segment", "neighbour")

    # Split the bits round-robin into k + 2 bands. Fingerprints within k bits match on at least two.
    num_bands = max_distance + 2
    band_pair_masks = [
        _bit_mask(
            bit for bit in range(FINGERPRINT_BITS) if bit % num_bands in band_pair
        )
        for band_pair in combinations(range(num_bands), 2)
    ]
    non_segment_mask = bitwise_not("segment")

    def explode_buckets(df: DataFrame, output_col: str) -> DataFrame:
        band_bits = (
            col("fingerprint").bitwiseAND(col("mask")).bitwiseAND(non_segment_mask)
        )
        return df.select(
            "*", posexplode(array(*band_pair_masks)).alias("part", "mask")
        ).select(
            "segment",
            "part",
            band_bits.bitwiseOR(col("value")).alias("bucket"),
            col("fingerprint").alias(output_col),
        )

    differing_bits = col("one").bitwiseXOR(col("other"))
    first_matching_band_pair = coalesce(
        *[
            when(
                differing_bits.bitwiseAND(non_segment_mask).bitwiseAND(mask) == 0, index
            )
            for index, mask in enumerate(band_pair_masks)
        ]
    )
    is_neighbour_match = differing_bits.bitwiseAND(col("segment")) != 0
    return (
        explode_buckets(segment_rows.union(neighbour_probes), "one")
        .join(
            explode_buckets(segment_rows, "other").hint("merge"),
            ["bucket", "segment", "part"],
        )
        .filter(bit_count(differing_bits) <= max_distance)
        .filter(is_neighbour_match | (col("one") < col("other")))
        .filter(col("part") == first_matching_band_pair)
        .select("one", "other")
    )


def _find_one_bit_neighbours(segment_values: DataFrame) -> DataFrame:
    """Pair each segment `value` with every `neighbour` that differs by one additional set bit."""
    wildcard = col("wildcard")
    variants = (
        segment_values.withColumn(
            "wildcard",
            explode(array(*[_bit_mask([bit]) for bit in range(FINGERPRINT_BITS)])),
        )
        .filter(wildcard.bitwiseAND(col("segment")) != 0)
        .withColumn("variant", col("value").bitwiseAND(bitwise_not(wildcard)))
    )
    join_keys = ["variant", "wildcard", "segment"]
    unset_variants = variants.filter("value = variant").select(join_keys)
    return (
        variants.filter("value != variant")
        .select(join_keys)
        .join(unset_variants.hint("merge"), join_keys, "left_semi")
        .selectExpr("segment", "variant AS value", "variant | wildcard AS neighbour")
    )


def _bit_mask(bit_positions) -> Column:
    unsigned = reduce(int.__or__, (1 << bit for bit in bit_positions))
    return lit(unsigned - (unsigned >> 63 << 64)).cast("long")


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key (`doc`), its `fingerprint` and its group's canonical key (`first`)."""
    keyed_docs = docs.select(document_key().alias("doc"), "text")
    doc_fingerprints = materialize(
        with_fingerprints(keyed_docs, shingle_words).drop("text"), "fingerprints"
    )
    nulls_last_key = struct(isnull("doc.doc_id").alias("unnamed"), "doc")
    distinct_fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(F.min(nulls_last_key).alias("own")),
        "classes",
    )
    components = connected_components(
        find_similar_fingerprints(distinct_fingerprints, max_distance), "one", "other"
    )
    members = distinct_fingerprints.join(
        components.toDF("fingerprint", "component"), "fingerprint", "left"
    )
    canonical_by_component = (
        members.dropna(subset="component")
        .groupBy("component")
        .agg(F.min("own").alias("of"))
    )
    canonical_by_fingerprint = lookup_join(
        members.withColumn("component", coalesce("component", "fingerprint")),
        canonical_by_component,
        ["component"],
        "left",
    ).select("fingerprint", coalesce("of", "own")["doc"].alias("first"))
    # Every row has a match, but an inner join would let Spark broadcast the per-document table.
    return lookup_join(
        doc_fingerprints, canonical_by_fingerprint, ["fingerprint"], "left"
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    hashes, text_indices = hash_shingles(texts, shingle_words)
    # Building a histogram per byte and then summing its bits is faster than counting bit by bit.
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], 1, bitorder="little"
    )
    bit_counts = [
        np.bincount(text_indices * 256 + byte, minlength=len(texts) * 256).reshape(
            -1, 256
        )
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = (
        2 * np.hstack(bit_counts)
        > np.bincount(text_indices, minlength=len(texts))[:, None]
    )
    return np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()
