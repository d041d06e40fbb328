"""Reshaping between long and wide formats, and reindexing to a fixed set of rows."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    inline,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    when,
)

from cadencia.functions.columns import verbatim
from cadencia.functions.missing import nan_to_null


def explode_rows(rows: Iterable[Mapping[str, object]]) -> Column:
    """Build a generator that explodes each input row into `rows` of columns and literals."""
    structs = [
        struct(*[lit(value).alias(name) for name, value in row.items()]) for row in rows
    ]
    return inline(array(*structs))


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add expensive columns so that downstream filters and expressions do not recompute them.

    The optimizer inlines a regular column's expression into each filter that uses it, but
    does not inline the output of a generator.
    """
    return df.select("*", explode_rows([columns]))


def unpivot_numeric(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns into `(column_name, value)` rows, dropping null and NaN values."""
    numeric_cols = [
        nan_to_null(verbatim(name).cast("double")).alias(name) for name in columns
    ]
    unpivoted = df.select(*keep, *numeric_cols).unpivot(
        list(keep), None, "column_name", "value"
    )
    return unpivoted.filter(col("value").isNotNull())


def pivot_matrix(
    df: DataFrame,
    index_col: str,
    pivot_col: str,
    value_col: str,
    column_names: Mapping[object, str] | None = None,
) -> DataFrame:
    """Pivot rows that are unique by `index_col` and `pivot_col`; missing cells are null.

    `column_names` maps pivot values to output columns, which fixes the schema in advance. Without
    it, an extra pass finds the distinct values, which become the columns in ascending order.
    """
    if column_names is None:
        return (
            df.dropna(subset=[pivot_col])
            .groupBy(index_col)
            .pivot(pivot_col)
            .agg(first(value_col))
        )
    matrix = (
        df.groupBy(index_col).pivot(pivot_col, list(column_names)).agg(first(value_col))
    )
    return matrix.toDF(index_col, *column_names.values())


def reindex_labels(
    df: DataFrame, key: str, labels: Sequence[str], position: str | None = None
) -> DataFrame:
    """Return exactly one row per label, in the given order. `df` must be unique by `key`.

    Labels missing from `df` get nulls, and rows with other keys are dropped. `position`
    names an output column that numbers the labels from 1.
    """
    position_col = position or "_position"
    index = df.sparkSession.range(1, numPartitions=1).select(
        explode_rows(
            {key: label, position_col: i} for i, label in enumerate(labels, start=1)
        )
    )
    return index.join(df, key, "left").orderBy(position_col).drop("_position")


def daily_counts(
    df: DataFrame,
    keys: Sequence[str],
    start_date: Column,
    end_date: Column,
    count_col: str,
    weight: str | None = None,
) -> DataFrame:
    """Count rows per key and `event_date` from `start_date` to `end_date`, filling gaps with 0.

    Every key in `df` gets the full series, even if all its rows fall outside the range.
    Rows are aggregated to one count per day before a key's data is collected in one task. For
    pre-aggregated input, `weight` names the column holding the counts.
    """
    in_range = col("event_date").between(col("_first"), col("_last"))
    counts = (
        df.groupBy(*keys, "event_date")
        .agg((F.sum(weight) if weight else count("*")).alias(count_col))
        .withColumns({"_first": start_date, "_last": end_date})
    )
    counts_by_day = map_from_entries(
        collect_list(when(in_range, struct("event_date", count_col)))
    )
    return (
        counts.groupBy(*keys, "_first", "_last")
        .agg(counts_by_day.alias("_by_day"))
        .select(
            *keys, "_by_day", explode(sequence("_first", "_last")).alias("event_date")
        )
        .select(
            *keys,
            "event_date",
            coalesce(try_element_at("_by_day", col("event_date")), lit(0)).alias(
                count_col
            ),
        )
    )
