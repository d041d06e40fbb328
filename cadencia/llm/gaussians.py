"""Multivariate Gaussian utilities: Spark moment aggregation and distance expressions."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property
from math import isqrt
from statistics import NormalDist

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import expr


@dataclass(frozen=True)
class Gaussian:
    """A multivariate Gaussian with mean and covariance estimated from `rows` vectors."""

    rows: float
    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def from_moments(cls, moments: Sequence[float]) -> "Gaussian":
        """Build a Gaussian from the output of `moment_sums`."""
        size = isqrt(2 * len(moments))
        products = np.zeros((size, size))
        products[np.tril_indices(size)] = moments
        products += np.tril(products, -1).T
        row_count = products[0, 0]
        mean = products[0, 1:] / products[0, 0]
        return cls(row_count, mean, products[1:, 1:] / row_count - np.outer(mean, mean))

    @cached_property
    def cholesky(self) -> np.ndarray:
        return np.linalg.cholesky(self.covariance)

    @property
    def log_determinant(self) -> float:
        return 2 * float(np.log(np.diag(self.cholesky)).sum())

    @cached_property
    def whitening(self) -> list[float]:
        """The flattened whitening transform: each row's intercept, then its coefficients."""
        inverse = np.linalg.inv(self.cholesky)
        rows = np.column_stack([-inverse @ self.mean, inverse]).tolist()
        return [
            coefficient
            for index, row in enumerate(rows)
            for coefficient in row[: index + 2]
        ]


def moment_sums(vector_col: str, size: int) -> Column:
    """Aggregate an array column into a single array of its count, sums and sums of products."""
    terms = ["1D", *(f"{vector_col}[{index}]" for index in range(size))]
    sums = [f"sum({terms[i]} * {terms[j]})" for i, j in zip(*np.tril_indices(size + 1))]
    return expr(f"array({', '.join(sums)})")


def squared_mahalanobis(
    vector_col: str, size: int, whitening_exprs: Iterable[str]
) -> Column:
    """Compute an array column's squared Mahalanobis distance from SQL whitening coefficients."""
    coefficients = iter(whitening_exprs)
    terms = ["1D", *(f"{vector_col}[{index}]" for index in range(size))]
    components = [
        " + ".join(f"{next(coefficients)} * {term}" for term in terms[: axis + 2])
        for axis in range(size)
    ]
    return expr(" + ".join(f"pow({component}, 2)" for component in components))


def chi_square_quantile(probability: float, dof: int) -> float:
    """Approximate a chi-square quantile with the Wilson-Hilferty (1931) cube-root transform."""
    variance = 2 / (9 * dof)
    return dof * NormalDist(1 - variance, variance**0.5).inv_cdf(probability) ** 3
