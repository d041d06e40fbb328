import zlib
from collections import Counter, defaultdict

import pytest
from xxhash import xxh64_intdigest

from cadencia.llm import queries
from cadencia.llm.sharding import (
    assign_shards,
    read_slot_map,
    update_slot_map,
    write_shards,
)
from cadencia.llm.tables import DOCUMENTS
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    doc,
    documents,
    create_numbered_docs,
    generate_text,
    with_colliding_columns,
)
from tests.support import assert_same_rows, collect_rows

TEXTS = [generate_text(seed, 5 + seed % 40) for seed in range(3000)]


def compute_shard_skew(docs, slot_map):
    sizes = Counter()
    for shard, text in collect_rows(
        assign_shards(docs, slot_map).select("shard", "text")
    ):
        sizes[shard] += len(text) + 1
    assert set(sizes) == set(slot_map.owners)
    return max(sizes.values()) / min(sizes.values())


def assert_contiguous_positions(shard_positions):
    by_shard = defaultdict(list)
    for shard, position in shard_positions:
        by_shard[shard].append(position)
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in by_shard.values()
    )


def test_adding_shard_minimizes_data_movement_and_retains_all_versions(spark, output):
    docs = create_numbered_docs(spark, TEXTS)
    initial = update_slot_map(docs, output, shards=4)
    assert update_slot_map(docs, output, shards=4) == initial
    scaled_out = update_slot_map(docs, output, shards=5)
    moved_bytes = sum(
        scaled_out.sizes[slot] for slot in scaled_out.moved_since(initial)
    )
    assert moved_bytes / sum(scaled_out.sizes) == pytest.approx(1 / 5, abs=0.02)
    scaled_in = update_slot_map(docs, output, shards=3)
    assert set(scaled_in.owners) == {0, 1, 2}
    assert (
        max(
            compute_shard_skew(docs, slot_map)
            for slot_map in (initial, scaled_out, scaled_in)
        )
        < 1.02
    )
    versions = [read_slot_map(spark, output, version) for version in (1, 2, None, 4)]
    assert versions == [initial, scaled_out, scaled_in, None]


@pytest.mark.usefixtures("cluster_like")
def test_shards_stay_balanced_with_many_duplicate_and_null_texts(spark, output):
    docs = create_numbered_docs(
        spark, TEXTS + [generate_text(0, 40)] * 3000 + [None] * 3000
    )
    slot_map = update_slot_map(docs, f"{output}/map", shards=8)
    assert len(slot_map.oversized) == 1
    assert compute_shard_skew(docs.dropna(), slot_map) < 1.05
    stored = write_shards(docs, slot_map, f"{output}/shards")
    assert_contiguous_positions(collect_rows(stored.select("shard", "position")))
    assert stored.count() == 9000


def test_assigns_largest_slots_first_without_splitting_groups_that_fit(spark, output):
    num_duplicates = int(
        0.79 / 7.21 * sum(len(text) + 1 for text in TEXTS) / (len(generate_text(0)) + 1)
    )
    texts = TEXTS + [generate_text(0)] * num_duplicates
    sizes = Counter(dict.fromkeys(range(4096), 1))
    loads = [0] * 8
    shard_by_slot = {}
    for text in texts:
        sizes[xxh64_intdigest(text.encode(), 42) % 4096] += len(text) + 1
    for slot, size in sizes.most_common():
        shard_by_slot[slot] = loads.index(min(loads))
        loads[shard_by_slot[slot]] += size
    docs = create_numbered_docs(spark, texts)
    assignments = assign_shards(docs, update_slot_map(docs, output, 8)).select(
        "text", "shard"
    )
    expected = [
        (text, shard_by_slot[xxh64_intdigest(text.encode(), 42) % 4096])
        for text in texts
    ]
    assert_same_rows(collect_rows(assignments), expected)
    assert max(loads) < 1.01 * min(loads)


def test_hot_key_is_split_across_shards_only_while_skewed(spark, output):
    uniform_docs = create_numbered_docs(spark, TEXTS)
    skewed_docs = with_colliding_columns(
        uniform_docs.union(documents(spark, [doc(None, generate_text(0, 40))] * 3000))
    )
    slot_map = update_slot_map(skewed_docs, f"{output}/map", shards=8)
    assert compute_shard_skew(skewed_docs, slot_map) < 1.02
    stored = write_shards(skewed_docs, slot_map, f"{output}/shards")
    assert_contiguous_positions(
        shard_positions := collect_rows(stored.select("shard", "position"))
    )
    assert len(shard_positions) == 6000
    assert not update_slot_map(uniform_docs, f"{output}/map", shards=8).oversized


def test_edge_case_rows_are_stored_unchanged(spark, output):
    docs = with_colliding_columns(documents(spark, EDGE_CASE_ROWS))
    stored = write_shards(
        docs, update_slot_map(docs, f"{output}/map", 3), f"{output}/shards"
    )
    expected = [tuple(row.values()) for row in EDGE_CASE_ROWS]
    assert_same_rows(collect_rows(stored.select(*DOCUMENTS.columns)), expected)
    assert_contiguous_positions(collect_rows(stored.select("shard", "position")))
    assert_extra_columns_preserved(stored, ["shard", "virtual_slot", "position"])


@pytest.mark.parametrize("shards", [0, 17])
def test_rejects_out_of_range_shard_count(spark, output, shards):
    with pytest.raises(ValueError, match="between 1 and 16"):
        update_slot_map(create_numbered_docs(spark, []), output, shards, slots=16)


def test_query_balances_bytes_and_colocates_duplicate_texts(spark, sample_dir):
    texts = dict(
        collect_rows(DOCUMENTS.read(spark, sample_dir).select("doc_id", "text"))
    )
    assignments = queries.balanced_shards(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in assignments) == sorted(texts)
    sizes, shard_by_text = Counter(), {}
    for row in assignments:
        text = texts[row.doc_id].encode()
        assert (row["size"], row.text_crc32) == (len(text) + 1, zlib.crc32(text))
        assert shard_by_text.setdefault(text, row.shard) == row.shard
        sizes[row.shard] += row["size"]
    assert sorted(sizes) == list(range(8)) and max(sizes.values()) < 1.01 * min(
        sizes.values()
    )
    assert_contiguous_positions((row.shard, row.slot) for row in assignments)
