"""Approximate nearest-neighbour search by Jaccard similarity, linear in the number of sets.

Each band randomly permutes the items and sorts the sets by their prefix, as in Bawa et al.,
"LSH Forest" (2005). Similar sets often share a prefix, so each set is compared only with a fixed
number of neighbours in that order. Frequent items and large clusters do not cause skew: they only
span more of the sort order, which is split into equally sized range partitions.
"""

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, explode, isnull, lit, sort_array, transform

from cadencia.operators.ranking import top_k_per_group
from cadencia.session import truncate_lineage, materialize_as_parquet, new_scratch_path

BANDS_PER_PASS = 12
SORT_PREFIX_LENGTH = 6

Batches = Iterator[pa.RecordBatch]


def similar_sets(
    sets: DataFrame,
    threshold: float,
    partners: int,
    num_neighbours: int = 16,
    tolerance: float = 0.03,
) -> DataFrame:
    """Find up to `partners` matches (`other_id`) per `id`, with an exact `similarity >= threshold`.

    `sets` has one row per `id`, with `items` as a non-empty array of distinct integers. Sets with
    no match are retried in further passes with new bands, until doubling the passes would, at the
    last pass's yield, increase the number of matched sets by at most the fraction `tolerance`.
    A few sets can therefore be missed, and the matches found depend on the partitioning.
    """
    scratch_path = new_scratch_path(sets.sparkSession, "similar-sets")
    sets = truncate_lineage(sets.select("id", "items"))
    id_type = sets.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, other_id {id_type}, similarity double"
    matches = sets.sparkSession.createDataFrame([], schema).limit(0)
    num_matched = 0
    for pass_index in count():
        matched_ids = matches.select("id", lit(True).alias("settled")).distinct()
        pairs = (
            _sort_by_band(
                sets.join(matched_ids, "id", "left"), pass_index * BANDS_PER_PASS
            )
            .mapInArrow(
                _make_neighbour_search(threshold, partners, num_neighbours), schema
            )
            .distinct()
        )
        top_matches = top_k_per_group(
            pairs, ["id"], [desc("similarity"), "other_id"], partners
        )
        top_matches = materialize_as_parquet(
            top_matches, f"{scratch_path}/pass-{pass_index}"
        )
        matches = matches.union(top_matches.drop("place"))
        num_newly_matched = top_matches.filter("place = 1").count()
        num_matched += num_newly_matched
        if pass_index and num_newly_matched * pass_index <= tolerance * num_matched:
            return matches


def _sort_by_band(sets: DataFrame, first_band: int) -> DataFrame:
    bands = lit(list(range(first_band, first_band + BANDS_PER_PASS)))
    sorted_hashes = sort_array(transform("items", lambda item: F.hash("band", item)))
    return (
        sets.withColumn("band", explode(bands))
        .withColumn("first_items", F.slice(sorted_hashes, 1, SORT_PREFIX_LENGTH))
        .repartitionByRange("band", "first_items", F.hash("band", "id"))
        .sortWithinPartitions("band", "first_items", F.hash("band", "id"))
        .select("id", "items", isnull("settled").alias("seeks"))
    )


def _make_neighbour_search(
    threshold: float, partners: int, num_neighbours: int
) -> Callable[[Batches], Batches]:
    """Build the search as a closure, which is pickled by value so executors don't need this package."""

    def find_similar_pairs(
        rows: pa.RecordBatch,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        row_indices = rows["items"].value_parent_indices().to_numpy()
        item_codes = (
            rows["items"]
            .flatten()
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.int64)
        )
        # With this encoding, two entries are close only if they are the same item in nearby sets.
        stride = len(rows) + num_neighbours
        entries = np.sort(item_codes * stride + row_indices)
        intersections = np.zeros((len(rows), num_neighbours + 1), np.int64)
        for lag in range(1, num_neighbours + 1):
            gaps = entries[lag:] - entries[:-lag]
            nearby_indices = np.flatnonzero(gaps <= num_neighbours)
            np.add.at(
                intersections,
                (entries[nearby_indices] % stride, gaps[nearby_indices]),
                1,
            )
        left, offset = intersections.nonzero()
        sizes = np.bincount(row_indices, minlength=len(rows))
        similarity = intersections[left, offset] / (
            sizes[left] + sizes[left + offset] - intersections[left, offset]
        )
        meets_threshold = similarity >= threshold
        return (
            left[meets_threshold],
            (left + offset)[meets_threshold],
            similarity[meets_threshold],
        )

    def select_top_matches(rows: pa.RecordBatch) -> pa.RecordBatch:
        left, right, similarity = find_similar_pairs(rows)
        src = np.r_[left, right]
        dst = np.r_[right, left]
        similarity = np.r_[similarity, similarity]
        ids = rows["id"].dictionary_encode().indices.to_numpy()
        is_candidate = rows["seeks"].to_numpy(zero_copy_only=False)[src] & (
            ids[src] != ids[dst]
        )
        order = np.flatnonzero(is_candidate)[
            np.lexsort((-similarity[is_candidate], src[is_candidate]))
        ]
        top_indices = order[
            np.arange(len(order)) - np.searchsorted(src[order], src[order]) < partners
        ]
        pairs = [
            rows["id"].take(src[top_indices]),
            rows["id"].take(dst[top_indices]),
            similarity[top_indices],
        ]
        return pa.record_batch(pairs, ["id", "other_id", "similarity"])

    def search_partition(batches: Batches) -> Batches:
        overlap = []
        for batch in batches:
            rows = pa.concat_batches([*overlap, batch])
            overlap = [rows[-num_neighbours:]]
            yield select_top_matches(rows)

    return search_partition
