"""Per-language collocation mining, for phrases such as "machine learning".

Each task splits its texts into shards of a few megabytes, builds an FM-index per shard and
enumerates its n-grams. A phrase that is rare in every shard can be frequent overall, so all partial
counts are summed. Nearly all of them are 1, and the per-row overhead would far exceed the size of
the phrase itself. Phrases are therefore hashed into buckets and shuffled as one packed row per
shard, language and bucket. There are as many buckets as shards, so neither grows in size with the
corpus or its largest language. The input per aggregation task is also bounded, because the number
of tasks scales with the number of buckets.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    desc,
    explode,
    expr,
    greatest,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    sequence,
    split,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from cadencia.llm.batches import (
    BatchIterator,
    map_blocks,
    coalesce_batches,
    sanitize_text,
)
from cadencia.llm.fm_index import SEPARATOR_ID, BidirectionalIndex, Grams
from cadencia.llm.frames import materialize
from cadencia.llm.texts import as_binaries, as_bytes, factorize, lengths_to_offsets
from cadencia.operators.joins import lookup_join
from cadencia.operators.ranking import top_k_per_group

# Phrases never span a phrase delimiter. Word delimiters only separate words.
PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"
WORD_DELIMITERS = b" \t"

UNDETERMINED = "und"
SHARD_BYTES = 3 * 2**20
BUCKETS_PER_TASK = 16
PARTIAL_COUNT_SCHEMA = "lang string, bucket long, phrases binary, counts array<int>"
EXTENSION_COLUMNS = ("left_extension", "right_extension")

# Number of partitions per language in the first stage of the top-k ranking.
RANKING_PARTITIONS = 256


def count_phrases(
    docs: DataFrame,
    max_words: int = 3,
    min_count: int = 10,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return the exact `count` per `lang` of each `phrase` occurring at least `min_count` times.

    A phrase has up to `max_words` space-separated words, with ASCII letters lowercased. Overlapping
    occurrences are counted. The empty phrase holds the language's total word count.

    A null language becomes `und`. Null and empty texts contribute nothing, duplicate rows are each
    counted, and other columns are ignored. Texts are never split or truncated for indexing. Empty
    input returns no rows.
    """
    if max_words < 1:
        raise ValueError("A phrase must be allowed at least one word.")
    lang = make_valid_utf8(coalesce(col("lang"), lit(UNDETERMINED)))
    texts = docs.select(lang.alias("lang"), sanitize_text())
    buckets = (docs.agg(F.sum(octet_length("text"))).first()[0] or 0) // shard_bytes + 1
    index_shards = partial(
        _index_shards, depth=max_words, buckets=buckets, size=shard_bytes
    )

    def sum_bucket(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        frequent = _merge_partial_counts(batches).filter(pc.field("count") >= min_count)
        phrases = frequent["phrase"].cast(pa.string())
        columns = [pa.repeat(key[0], len(frequent)), phrases, frequent["count"]]
        yield from pa.table(columns, ["lang", "phrase", "count"]).to_batches()

    shuffle_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partial_counts = (
        map_blocks(texts, index_shards, PARTIAL_COUNT_SCHEMA)
        .repartition(
            max(shuffle_partitions, buckets // BUCKETS_PER_TASK), "lang", "bucket"
        )
        .groupBy("lang", "bucket")
    )
    counts = partial_counts.applyInArrow(
        sum_bucket, "lang string, phrase string, count long"
    )
    return materialize(counts, "phrase-counts")


def score_phrases(counts: DataFrame) -> DataFrame:
    """Compute a cohesion score for each multi-word phrase from `count_phrases`.

    Splitting a phrase in two gives a `left_count` and a `right_count`. The `score` is the squared
    phrase count divided by their product, in integer millionths. The lowest-scoring split is used,
    with ties going to the first. `left_extension` and `right_extension` are the counts of the most
    frequent phrase in `counts` with one more word on that side, or 0 if there is none.
    """
    words = split("phrase", " ")
    split_pos = col("cut")
    splits = (
        counts.filter(col("phrase").contains(" "))
        .withColumn("size", F.size(words))
        .withColumn("cut", explode(sequence(lit(1), col("size") - 1)))
        .withColumn("left", array_join(F.slice(words, 1, split_pos), " "))
        .withColumn(
            "right", array_join(F.slice(words, split_pos + 1, col("size")), " ")
        )
    )
    with_counts = splits
    for side in ("left", "right"):
        side_counts = counts.selectExpr(
            "lang", f"phrase AS `{side}`", f"count AS {side}_count"
        )
        with_counts = lookup_join(with_counts, side_counts, ["lang", side])
    weakest = F.min(
        struct(_cohesion_score().alias("score"), "cut", "left_count", "right_count")
    )
    return (
        with_counts.groupBy("lang", "phrase")
        .agg(F.max("count").alias("count"), weakest.alias("weakest"))
        .select("lang", "phrase", "count", "weakest.*")
        .join(_most_frequent_extensions(splits), ["lang", "phrase"], "left")
        .fillna(0, EXTENSION_COLUMNS)
    )


def mine_collocations(
    docs: DataFrame,
    top: int = 2000,
    max_words: int = 3,
    min_count: int = 10,
    nested_percent: int = 50,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return the `top` rows of `score_phrases` per language, with `rank` and `total_words`.

    A phrase is excluded if a single longer phrase accounts for at least `nested_percent` of its
    occurrences, e.g. "new york" if it mostly occurs in "new york times". Score ties are broken by
    descending count, then by phrase in UTF-8 order. See `count_phrases` for input edge cases.
    """
    counts = count_phrases(docs, max_words, min_count, shard_bytes)
    max_extension = greatest(*EXTENSION_COLUMNS)
    non_nested = score_phrases(counts).filter(
        100 * max_extension < nested_percent * col("count")
    )
    order_by = [desc("score"), desc("count"), "phrase"]
    salted = non_nested.withColumn("part", pmod(xxhash64("phrase"), RANKING_PARTITIONS))
    candidates = top_k_per_group(salted, ["lang", "part"], order_by, top, place="rank")
    ranked = top_k_per_group(
        candidates.drop("part", "rank"), ["lang"], order_by, top, "rank"
    )
    totals = counts.filter(col("phrase") == "").selectExpr(
        "lang", "count AS total_words"
    )
    return ranked.join(totals, "lang")


def _cohesion_score() -> Column:
    """Compute the score in decimal arithmetic, which is exact for counts up to 10^16."""
    return expr(
        "(cast(count AS decimal(38)) * count * 1000000)"
        " div (cast(left_count AS decimal(38)) * right_count)"
    )


def _most_frequent_extensions(splits: DataFrame) -> DataFrame:
    """Return the count of each phrase's most frequent one-word extension on each side."""
    left_extensions = splits.filter("size > 2 AND cut = 1").selectExpr(
        "lang", "`right` AS phrase", "count AS left_extension"
    )
    right_extensions = splits.filter("size > 2 AND cut = size - 1").selectExpr(
        "lang", "`left` AS phrase", "count AS right_extension"
    )
    return (
        left_extensions.unionByName(right_extensions, allowMissingColumns=True)
        .groupBy("lang", "phrase")
        .agg(*[F.max(side).alias(side) for side in EXTENSION_COLUMNS])
    )


class _Shard:
    """Texts encoded as one array of `ids`, with a 1-based id per (language, word) pair."""

    def __init__(self, rows: pa.RecordBatch) -> None:
        words, text_idx, segment_ids = _tokenize(rows["text"])
        word_ids, vocabulary = factorize(words)
        lang_ids, self.langs = factorize(rows["lang"])
        pair_ids, pairs = factorize(
            pa.array(lang_ids[text_idx].astype(np.int64) << 32 | word_ids)
        )
        self.ids = np.full(
            len(words) + segment_ids.max(initial=0) + 1, SEPARATOR_ID, np.int32
        )
        self.ids[np.arange(len(words)) + segment_ids] = pair_ids + 1
        self.lang_of, pair_word_ids = np.divmod(pairs.to_numpy(), 2**32)
        self.words = vocabulary.take(pair_word_ids)
        self.hashes = np.fromiter(
            map(xxh64_intdigest, self.words.to_pylist()), np.uint64
        )
        self.totals = np.bincount(lang_ids[text_idx], minlength=len(self.langs)).astype(
            np.int32
        )

    def parcels(self, ngrams: Grams, buckets: int) -> pa.RecordBatch:
        pair_ids = ngrams.ids.T - 1
        hashes = np.zeros(len(ngrams.counts), np.uint64)
        for column in pair_ids:
            hashes = (hashes + self.hashes[column]) * np.uint64(0x9E3779B97F4A7C15)
        keys = (
            self.lang_of[pair_ids[0]] * buckets
            + (hashes >> 16).astype(np.int64) % buckets
        )
        # In index order, adjacent phrases share prefixes, which compresses well.
        order = np.argsort(keys * len(self.ids) + ngrams.forward)
        words = [self.words.take(column[order]) for column in pair_ids]
        phrases = pc.binary_join_element_wise(*words, b" ")
        return self._packed(keys[order], buckets, phrases, ngrams.counts[order])

    def word_totals(self) -> pa.RecordBatch:
        """Return each language's word total as a partial count of the empty phrase, in bucket 0."""
        empty_phrases = pa.repeat(b"", len(self.langs))
        return self._packed(np.arange(len(self.langs)), 1, empty_phrases, self.totals)

    def _packed(
        self, keys: np.ndarray, buckets: int, phrases: pa.Array, counts: np.ndarray
    ) -> pa.RecordBatch:
        starts = np.flatnonzero(np.diff(keys, prepend=-1))
        offsets = np.append(starts, len(keys))
        lang_ids, bucket_ids = np.divmod(keys[starts], buckets)
        return pa.record_batch(
            {
                "lang": self.langs.take(lang_ids),
                "bucket": bucket_ids,
                "phrases": pc.binary_join(
                    pa.ListArray.from_arrays(offsets, phrases), b"\n"
                ),
                "counts": pa.ListArray.from_arrays(offsets, counts),
            }
        )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return all words with their text and segment indices. Phrase delimiters end a segment."""
    data, offsets = as_bytes(
        pc.binary_join_element_wise(pc.ascii_lower(texts), "", "\n")
    )
    is_phrase_delimiter = np.isin(np.arange(256), list(PHRASE_DELIMITERS))[data]
    in_word = ~np.isin(np.arange(256), list(PHRASE_DELIMITERS + WORD_DELIMITERS))[data]
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts, ends = boundaries[0::2], boundaries[1::2]
    is_segment_end = np.logical_or.reduceat(is_phrase_delimiter, starts)
    text_idx = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets))
    )
    words = as_binaries(data[in_word], lengths_to_offsets(ends - starts))
    return words, text_idx, np.cumsum(is_segment_end) - is_segment_end


def _index_shards(
    blocks: BatchIterator, depth: int, buckets: int, size: int
) -> BatchIterator:
    for shard in map(_Shard, coalesce_batches(blocks, size)):
        yield shard.word_totals()
        for ngrams in BidirectionalIndex(shard.ids, depth).grams():
            yield shard.parcels(ngrams, buckets)


def _merge_partial_counts(batches: BatchIterator) -> pa.Table:
    """Sum counts incrementally, so a phrase found in every shard is held in memory only once."""
    totals = pa.schema({"phrase": pa.binary(), "count": pa.int64()}).empty_table()
    for batch in coalesce_batches(batches, 4 * SHARD_BYTES):
        columns = [
            pc.split_pattern(batch["phrases"], "\n").flatten(),
            batch["counts"].flatten(),
        ]
        combined = pa.concat_tables([totals, pa.table(columns, schema=totals.schema)])
        sums = combined.group_by("phrase", use_threads=False).aggregate(
            [("count", "sum")]
        )
        totals = sums.select(["phrase", "count_sum"]).rename_columns(
            totals.schema.names
        )
    return totals
