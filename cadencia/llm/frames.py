"""Helpers for adding results to a DataFrame of documents, regardless of its other columns."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    least,
    lit,
    octet_length,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from cadencia.functions.columns import unique_column_name, verbatim
from cadencia.operators.joins import lookup_join, may_broadcast
from cadencia.session import materialize_as_parquet, new_scratch_path

# Maximum number of duplicates of one row that may land in a task before it counts as skew.
SKEW_THRESHOLD_ROWS = 1024


def document_key() -> Column:
    """Return a document key that handles null or reused ids. Only exact duplicates share a key."""
    return struct(col("doc_id").alias("doc_id"), xxhash64("text").alias("text_hash"))


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Evaluate a struct once and add each of its fields as a column."""
    struct_col = unique_column_name(df, "_record")
    with_struct = df.withColumn(struct_col, struct_expr)
    fields = with_struct.schema[struct_col].dataType.names
    return with_struct.withColumns(
        {field: col(struct_col)[field] for field in fields}
    ).drop(struct_col)


def join_document_results(
    docs: DataFrame,
    results: DataFrame,
    derive_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join `results`, which must be unique on `doc`, and add columns derived from each row.

    `derive_columns` receives the row as a struct, or null if there is no match. The texts are
    shuffled only if the results are too large to broadcast.
    """
    key_col = unique_column_name(docs, "_doc")
    result_col = unique_column_name(docs, "_found")
    lookup = materialize_lookup(results.select(struct("*").alias(result_col)))
    keyed = docs.withColumn(key_col, document_key())
    joined = keyed.join(lookup, col(key_col) == col(result_col)["doc"], "left")
    return joined.withColumns(dict(derive_columns(col(result_col)))).drop(
        key_col, result_col
    )


def with_duplicate_index(
    docs: DataFrame, index_col: str, flood_rows: int = SKEW_THRESHOLD_ROWS
) -> DataFrame:
    """Add an index that distinguishes exact duplicate rows, for use as a hash partitioning salt.

    Duplicates are numbered from 0 for ids with more than `flood_rows` rows; all other rows get 0.
    They are aggregated to a count and then exploded again, so no single task receives them all.
    """
    skewed_ids = materialize_lookup(
        docs.groupBy("doc_id").count().filter(col("count") > flood_rows)
    )
    with_default_index = docs.withColumn(index_col, lit(0).cast("long"))
    if skewed_ids.isEmpty():
        return with_default_index
    count_col = unique_column_name(with_default_index, "_copies")
    chunk_start = col(index_col)
    skewed_docs = (
        lookup_join(docs, skewed_ids, ["doc_id"], "left_semi")
        .groupBy(*map(verbatim, docs.columns))
        .agg(count("*").alias(count_col))
        .withColumn(
            index_col,
            explode(sequence(lit(0), col(count_col) - 1, lit(SKEW_THRESHOLD_ROWS))),
        )
        .repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        .withColumn(
            index_col,
            explode(
                sequence(
                    chunk_start, least(chunk_start + SKEW_THRESHOLD_ROWS, count_col) - 1
                )
            ),
        )
    )
    non_skewed_docs = lookup_join(
        with_default_index, skewed_ids, ["doc_id"], "left_anti"
    )
    return non_skewed_docs.union(skewed_docs.drop(count_col))


def count_rows_and_bytes(docs: DataFrame) -> tuple[int, int]:
    """Return the row count and total text size in bytes, for choosing a partition count."""
    return tuple(docs.agg(count("*"), zeroifnull(F.sum(octet_length("text")))).first())


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to the shared scratch directory so that later steps do not rescan the texts."""
    return materialize_as_parquet(df, new_scratch_path(df.sparkSession, label))


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize a lookup table for joining to the corpus, and broadcast it if small enough."""
    df = materialize(df, "lookup")
    return broadcast(df) if may_broadcast(df) else df
