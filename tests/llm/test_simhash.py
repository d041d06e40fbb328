import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from cadencia.llm import queries
from cadencia.llm.frames import materialize
from cadencia.llm.simhash import (
    find_similar_fingerprints,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from cadencia.llm.tables import DOCUMENTS
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    doc,
    documents,
    generate_text,
    with_colliding_columns,
)
from tests.support import assert_same_rows, get_final_plan, collect_rows


def fingerprint(text, size=3):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - size + 1, 1)) if words else []
    hashes = np.array(
        [xxh64_intdigest(b" ".join(words[i : i + size]), 42) for i in starts], "u8"
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def signed(number):
    return number - (number >> 63 << 64)


def reference_duplicate_groups(rows, size=3, max_distance=2):
    fingerprints = [fingerprint(row["text"], size) for row in rows]
    groups = [{i} for i in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        if (
            fingerprints[i] ^ fingerprints[j]
        ).bit_count() <= max_distance and i not in groups[j]:
            for member in (merged := groups[i] | groups[j]):
                groups[member] = merged
    member_ids = [
        {rows[member]["doc_id"] for member in group} - {None} for group in groups
    ]
    return [
        (row["doc_id"], simhash, min(ids, default=None))
        for row, simhash, ids in zip(rows, fingerprints, member_ids)
    ]


def generate_near_duplicate_chain(count):
    """Yield documents that each differ from the previous one by a single word."""
    words = generate_text(0, 400).split()
    for i in range(count):
        words[i * 7 % len(words)] = f"edit{i}"
        yield doc(1000 - i, " ".join(words))


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 5])
def test_finds_all_similar_pairs_in_dense_clusters(spark, distance):
    rng = random.Random(distance)
    fingerprints = {
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(5)))
        for centre in (0, 2**64 - 1, rng.getrandbits(64))
        for _ in range(250)
    }
    expected = {
        frozenset(map(signed, pair))
        for pair in combinations(fingerprints, 2)
        if (pair[0] ^ pair[1]).bit_count() <= distance
    }
    df = spark.createDataFrame(
        [(signed(simhash),) for simhash in fingerprints], "fingerprint long"
    )
    assert (
        set(map(frozenset, collect_rows(find_similar_fingerprints(df, distance))))
        == expected
    )


@pytest.mark.usefixtures("cluster_like")
@pytest.mark.parametrize(("size", "distance"), [(3, 2), (5, 3)])
def test_groups_match_brute_force_for_edge_cases_and_transitive_duplicates(
    spark, size, distance
):
    rows = [
        *EDGE_CASE_ROWS,
        *generate_near_duplicate_chain(60),
        doc(11, "one"),
        doc(12, "école İ"),
    ]
    expected = [
        (i, signed(simhash), group_id)
        for i, simhash, group_id in reference_duplicate_groups(rows, size, distance)
    ]
    assert len({group_id for *_, group_id in expected}) < len(
        {simhash for _, simhash, _ in expected}
    )
    groups = find_near_duplicate_groups(
        with_colliding_columns(documents(spark, rows)), size, distance
    )
    assert_same_rows(collect_rows(groups), expected)


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *(doc(100 + n, generate_text(1).upper()) for n in range(500)),
        doc(99, generate_text(1)),
    ]
    deduplicated = drop_near_duplicates(with_colliding_columns(documents(spark, rows)))
    expected = [1, 4, 5, 6, 7, 8, 9, 9, 99, -(2**63), 2**63 - 1, None]
    assert_same_rows(
        collect_rows(deduplicated.select("doc_id")), [(doc_id,) for doc_id in expected]
    )
    assert_extra_columns_preserved(deduplicated)


def test_query_matches_brute_force_reference(spark, sample_dir):
    expected = reference_duplicate_groups(DOCUMENTS.read(spark, sample_dir).collect())
    groups = collect_rows(queries.simhash_groups(spark, sample_dir))
    assert_same_rows(
        groups,
        [
            (doc_id, f"{simhash:016x}", group_id)
            for doc_id, simhash, group_id in expected
        ],
    )


def test_fingerprint_variants_of_small_materialized_table_are_not_broadcast(spark):
    fingerprints = materialize(
        spark.createDataFrame([(0,), (3,), (-1,)], "fingerprint long"), "prints"
    )
    pairs = find_similar_fingerprints(fingerprints)
    assert "Broadcast" not in get_final_plan(pairs)
    assert set(map(frozenset, collect_rows(pairs))) == {frozenset((0, 3))}


def test_document_side_of_join_is_not_broadcast(spark):
    groups = find_near_duplicate_groups(
        documents(spark, [doc(n, generate_text(n % 2)) for n in range(20)])
    )
    assert "BuildLeft" not in get_final_plan(groups)
    assert sorted(collect_rows(groups.drop("fingerprint"))) == [
        (n, n % 2) for n in range(20)
    ]
