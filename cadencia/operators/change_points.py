"""Change point detection: split many short series into constant-mean segments at minimum penalised cost.

Uses optimal partitioning (Jackson et al., "An Algorithm for Optimal Partitioning of Data on an
Interval", 2005). Unlike binary segmentation, it also detects level shifts that later revert.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import IntegerType, StructField, StructType

from cadencia.session import register_pickle_by_value

# Costs within this relative tolerance of the minimum are treated as ties.
TIE_TOLERANCE = 1e-9


def with_segments(
    series: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
    min_length: int,
    penalty_factor: float = 1.0,
) -> DataFrame:
    """Add a zero-based `segment` number, ordered by `order_col` within each key.

    Each key's series is processed by one task and needs memory quadratic in its length, so
    pre-aggregate it, for example by day. Values must not be null. A `penalty_factor` above 1
    keeps only the more pronounced changes.
    """
    register_pickle_by_value(__name__)

    def assign_segments(table: pa.Table) -> pa.Table:
        table = table.sort_by(order_col)
        values = table[value_col].to_numpy().astype(float)
        change_points = find_change_points(
            values, penalty_factor * estimate_bic_penalty(values), min_length
        )
        segments = np.searchsorted(change_points, np.arange(len(values)), side="right")
        return table.append_column("segment", pa.array(segments, pa.int32()))

    schema = StructType([*series.schema, StructField("segment", IntegerType())])
    return series.groupBy(*keys).applyInArrow(assign_segments, schema)


def estimate_bic_penalty(values: np.ndarray) -> float:
    """Return the BIC penalty per change point.

    Noise is estimated from first differences, which are largely unaffected by level shifts.
    """
    return float(
        np.log(len(values)) * np.square(np.diff(values)).sum() / max(len(values) - 1, 1)
    )


def find_change_points(
    values: np.ndarray, penalty: float, min_length: int
) -> list[int]:
    """Return the change points that minimise squared error plus a `penalty` per change point.

    Each is the start index of a new segment. Ties prefer fewer change points, then earlier ones.
    A series too short to split has none.
    """
    if len(values) < 2 * min_length:
        return []
    costs = _segment_costs(values, min_length)
    # suffix_costs[k][i] is the minimum cost of values[i:] with exactly k change points.
    suffix_costs = [costs[:, -1]]
    for _ in range(len(values) // min_length - 1):
        suffix_costs.append((costs + suffix_costs[-1]).min(axis=1) + penalty)
    total_costs = np.array([row[0] for row in suffix_costs])
    cost_budget = total_costs.min() * (1 + TIE_TOLERANCE)
    starts = [0]
    for remaining_costs in reversed(
        suffix_costs[: np.argmax(total_costs <= cost_budget)]
    ):
        penalised_costs = costs[starts[-1]] + penalty
        starts.append(int(np.argmax(penalised_costs + remaining_costs <= cost_budget)))
        cost_budget -= penalised_costs[starts[-1]]
    return starts[1:]


def _segment_costs(values: np.ndarray, min_length: int) -> np.ndarray:
    """Return the sum of squared deviations for each `values[i:j]`, or infinity if it is too short."""
    costs = np.full((len(values) + 1,) * 2, np.inf)
    for start in range(len(values) - min_length + 1):
        # Subtract the first value to avoid catastrophic cancellation when the mean is large.
        shifted = values[start:] - values[start]
        lengths = np.arange(1, len(shifted) + 1)
        sum_squares = np.cumsum(shifted**2) - np.cumsum(shifted) ** 2 / lengths
        costs[start, start + min_length :] = sum_squares[min_length - 1 :]
    return costs
