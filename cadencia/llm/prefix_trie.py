"""Build a prefix trie of conversation turns and measure the savings from sharing prefixes.

Turns are hashed to short keys map-side, so no text is shuffled. Conversations are sorted by their
keys and range-partitioned into shards, which spreads even a heavily skewed prefix over many tasks.
Each shard dictionary-encodes its keys and builds a ternary search tree from them.

Only the prefixes of a shard's first and last conversation can span shards. The partial results for
these boundary nodes are merged afterwards; all other nodes are finalised within their shard.
"""

import hashlib
from collections import defaultdict
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    desc,
    lag,
    lead,
    lit,
    lpad,
    octet_length,
    sha2,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    transform,
    unhex,
)

from cadencia.llm.batches import (
    BatchIterator,
    compute_block_slices,
    map_batches,
    coalesce_batches,
)
from cadencia.llm.frames import materialize_lookup, materialize
from cadencia.llm.ternary_tree import ROOT, TernaryTree
from cadencia.llm.texts import as_bytes
from cadencia.operators.joins import lookup_join

# A turn key is the SHA-256 of its role and text, truncated to this length, plus the text size.
DIGEST_BYTES = 16
KEY_BYTES = DIGEST_BYTES + 4

SHARD_TURNS = 100_000

TOTAL_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
NODE_COLUMNS = ("conv_id", "depth", "parent_conv_id", *TOTAL_COLUMNS, "ends_sha256")
PARTIAL_NODE_SCHEMA = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
    "saved_tokens long, ends_sha256 string, size long, node binary, parent binary, ends string, "
    "shard long"
)
EMPTY_SHA256 = hashlib.sha256().hexdigest()


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    shard_turns: int = SHARD_TURNS,
) -> DataFrame:
    """Return one row per distinct conversation prefix in `turns`, including the empty prefix.

    `turns` has `conv_id`, `turn`, `role` and `text` columns. The `conv_id` column of
    `conversations` adds conversations that have no turns. Each output row has:

    - `conv_id`: the smallest id with this prefix, which with `depth` (in turns) identifies the node;
    - `parent_conv_id`: the `conv_id` of the prefix one turn shorter, or null for the root;
    - `n_convs`, `n_children`, `n_leaves`: counts of conversations with this prefix, child nodes,
      and leaves in the node's subtree;
    - `saved_tokens`: the UTF-8 bytes of text saved in the subtree by storing each turn once;
    - `ends_sha256`: the hash of the ascending, comma-joined ids of conversations that end here.

    A null role or text is treated as empty, and rows with a null `conv_id` are dropped. Null turns
    sort first, ties are broken by turn key, and duplicate rows count as separate turns. Other
    columns are ignored. Empty input returns no rows. The keys of a task's longest conversation must
    fit in memory, and texts are never truncated.
    """
    sort_cols = ["path", "conv_id"]
    paths = _build_conversation_paths(turns, conversations).repartitionByRange(
        *sort_cols
    )
    paths = paths.sortWithinPartitions(*sort_cols).withColumn(
        "range", spark_partition_id()
    )
    build = partial(_build_shards, shard_bytes=shard_turns * KEY_BYTES)
    partial_nodes = materialize(
        map_batches(paths, build, PARTIAL_NODE_SCHEMA), "trie-parts"
    )
    merged = materialize_lookup(
        _merge_boundary_nodes(partial_nodes.filter("node IS NOT NULL"))
    )
    parents = merged.selectExpr("node AS parent", "conv_id AS merged_conv_id")
    columns = [*NODE_COLUMNS, "parent"]
    nodes = (
        partial_nodes.filter("node IS NULL")
        .select(*columns)
        .union(merged.select(*columns))
    )
    boundary_children = lookup_join(
        nodes.filter("parent IS NOT NULL"), parents, ["parent"]
    )
    return (
        boundary_children.withColumn("parent_conv_id", col("merged_conv_id"))
        .select(*NODE_COLUMNS)
        .union(nodes.filter("parent IS NULL").select(*NODE_COLUMNS))
    )


def _turn_key() -> Column:
    role, text = (
        coalesce(col(name).cast("string"), lit("")) for name in ("role", "text")
    )
    digest = sha2(concat_ws(":", octet_length(role).cast("string"), role, text), 256)
    size = lpad(F.hex(octet_length(text)), 8, "0")
    return unhex(concat(substring(digest, 1, 2 * DIGEST_BYTES), size))


def _build_conversation_paths(
    turns: DataFrame, conversations: DataFrame | None
) -> DataFrame:
    """Build each conversation's `path` by concatenating its turn keys in order."""
    keyed = turns.select(
        "conv_id", struct("turn", _turn_key().alias("key")).alias("step")
    )
    if conversations is not None:
        keyed = keyed.unionByName(
            conversations.select("conv_id"), allowMissingColumns=True
        )
    keys = transform(sort_array(collect_list("step")), lambda step: F.hex(step["key"]))
    return (
        keyed.filter(col("conv_id").isNotNull())
        .groupBy(col("conv_id").cast("long").alias("conv_id"))
        .agg(unhex(array_join(keys, "")).alias("path"))
    )


def _build_shards(batches: BatchIterator, shard_bytes: int) -> BatchIterator:
    blocks = (
        batch[block]
        for batch in batches
        for block in compute_block_slices(
            batch["path"], shard_bytes, row_bytes=KEY_BYTES
        )
    )
    for shard_index, shard in enumerate(coalesce_batches(blocks, shard_bytes)):
        nodes = _build_shard_nodes(shard["conv_id"].to_pylist(), shard["path"])
        shard_id = shard["range"][0].as_py() << 32 | shard_index
        yield nodes.append_column("shard", pa.repeat(shard_id, len(nodes)))


def _build_shard_nodes(conv_ids: list[int], paths: pa.Array) -> pa.RecordBatch:
    """Build one shard's trie nodes. Boundary nodes also carry a `node` key and unhashed `ends`."""
    data, offsets = as_bytes(paths)
    # The dictionary is sorted, so the encoded id sequences preserve the sort order of the paths.
    keys, turn_ids = np.unique(data.view(f"S{KEY_BYTES}"), return_inverse=True)
    turn_ids, bounds = turn_ids.tolist(), (offsets // KEY_BYTES).tolist()
    tree = TernaryTree([turn_ids[start:end] for start, end in pairwise(bounds)])
    sizes = np.append(keys.view(f"S{DIGEST_BYTES}, >u4")["f1"], 0).astype(np.int64)[
        tree.ids
    ]

    terminal_ids = defaultdict(list)
    for node, conv_id in zip(tree.ends, conv_ids):
        terminal_ids[node].append(conv_id)
    parents, stats = _compute_node_stats(tree, terminal_ids, sizes.tolist())
    ends = {node: ",".join(map(str, ids)) for node, ids in terminal_ids.items()}
    hashes = {
        node: hashlib.sha256(ids.encode()).hexdigest() for node, ids in ends.items()
    }
    boundary = {}
    for index in (0, -1):
        boundary |= _prefix_keys(tree.ends[index], parents, paths[index].as_py())

    nodes = range(len(tree))
    return pa.record_batch(
        {
            **{name: pa.array(values, pa.int64()) for name, values in stats.items()},
            "ends_sha256": [hashes.get(node, EMPTY_SHA256) for node in nodes],
            "size": sizes,
            "node": pa.array(map(boundary.get, nodes), pa.binary()),
            "parent": pa.array(map(boundary.get, parents), pa.binary()),
            "ends": pa.array(
                [ends.get(n) if n in boundary else None for n in nodes], pa.string()
            ),
        }
    )


def _compute_node_stats(
    tree: TernaryTree, terminal_ids: dict[int, list[int]], sizes: list[int]
) -> tuple[list, dict[str, list]]:
    """Return each node's parent and statistics, computing depths top-down and totals bottom-up."""
    parents = [None] * len(tree)
    min_ids = [2**63] * len(tree)
    depths, n_convs, n_children, n_leaves, saved_bytes = (
        [0] * len(tree) for _ in range(5)
    )
    for node, ids in terminal_ids.items():
        min_ids[node], n_convs[node] = ids[0], len(ids)
    visit_order = [ROOT]
    for node, parent in tree.walk():
        parents[node], depths[node] = parent, depths[parent] + 1
        visit_order.append(node)
    for node in reversed(visit_order):
        n_leaves[node] = n_leaves[node] or 1
        saved_bytes[node] += (n_convs[node] - 1) * sizes[node]
        if (parent := parents[node]) is not None:
            min_ids[parent] = min(min_ids[parent], min_ids[node])
            n_convs[parent] += n_convs[node]
            n_children[parent] += 1
            n_leaves[parent] += n_leaves[node]
            saved_bytes[parent] += saved_bytes[node]
    parent_conv_ids = [
        None if parent is None else min_ids[parent] for parent in parents
    ]
    stats = (
        min_ids,
        depths,
        parent_conv_ids,
        n_convs,
        n_children,
        n_leaves,
        saved_bytes,
    )
    return parents, dict(zip(NODE_COLUMNS, stats))


def _prefix_keys(end_node: int, parents: list, path: bytes) -> dict[int, bytes]:
    """Map each node from the root to `end_node` to a prefix hash that is stable across shards."""
    path_to_root = [end_node]
    while path_to_root[-1] != ROOT:
        path_to_root.append(parents[path_to_root[-1]])
    digest, keys = hashlib.sha256(), {}
    for depth, node in enumerate(reversed(path_to_root)):
        keys[node] = digest.digest()[:DIGEST_BYTES]
        digest.update(path[depth * KEY_BYTES : (depth + 1) * KEY_BYTES])
    return keys


def _merge_boundary_nodes(partials: DataFrame) -> DataFrame:
    """Merge per-shard partial aggregates into one row per boundary `node`.

    The nodes that continue into the next shard form a single path from the root. That shard counts
    them again as children, determines whether the deepest is a leaf, and counts another copy of
    their turns as stored. After correcting the path for this, the partial aggregates can be summed.
    """
    continues = col("goes_on")
    bottom_up_window = Window.partitionBy("shard", continues).orderBy(desc("depth"))
    child_continues = lag(continues, default=False).over(bottom_up_window)
    overcounted_leaves = count_if(continues & (col("n_children") == 0)).over(
        bottom_up_window
    )
    duplicate_bytes = F.sum(col("size") * continues.cast("long")).over(bottom_up_window)
    next_shard = lead("shard").over(Window.partitionBy("node").orderBy("shard"))
    corrected = partials.withColumn("goes_on", next_shard.isNotNull()).select(
        "node",
        "parent",
        "depth",
        "conv_id",
        "n_convs",
        (col("n_children") - child_continues.cast("long")).alias("n_children"),
        (col("n_leaves") - overcounted_leaves).alias("n_leaves"),
        (col("saved_tokens") + duplicate_bytes).alias("saved_tokens"),
    )
    ends = (
        partials.filter("ends IS NOT NULL")
        .select("node", "shard", "ends")
        .repartition("node")
    )
    ends = ends.sortWithinPartitions("node", "shard")
    hashes = map_batches(ends, _hash_terminal_ids, "node binary, ends_sha256 string")
    return (
        corrected.unionByName(hashes, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            *[F.min(name).alias(name) for name in ("parent", "depth", "conv_id")],
            *[F.sum(name).alias(name) for name in TOTAL_COLUMNS],
            coalesce(F.min("ends_sha256"), lit(EMPTY_SHA256)).alias("ends_sha256"),
            lit(None).cast("long").alias("parent_conv_id"),
        )
    )


def _hash_terminal_ids(batches: BatchIterator) -> BatchIterator:
    """Stream each node's ids through SHA-256 in shard order, as partial digests cannot be merged."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for node, node_rows in groupby(rows, itemgetter("node")):
        digest = hashlib.sha256(next(node_rows)["ends"].encode())
        for node_row in node_rows:
            digest.update(f",{node_row['ends']}".encode())
        yield pa.record_batch({"node": [node], "ends_sha256": [digest.hexdigest()]})
