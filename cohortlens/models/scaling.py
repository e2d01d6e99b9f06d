"""Standardise columns, so that features in different units are on the same scale for fitting."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Scaling:
    """The row count, and each column's mean and population standard deviation."""

    count: int
    means: Mapping[str, float]
    deviations: Mapping[str, float]

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> "Scaling":
        means = F.array(*map(F.avg, columns))
        stddevs = F.array(*map(F.stddev_pop, columns))
        count, means, stddevs = df.agg(F.count("*"), means, stddevs).first()
        return cls(count, dict(zip(columns, means)), dict(zip(columns, stddevs)))

    @property
    def all_vary(self) -> bool:
        return all(self.deviations.values())

    def standardised(self) -> list[Column]:
        """Return the columns scaled to mean 0 and variance 1; a constant column becomes 0."""
        return [
            ((F.col(name) - self.means[name]) / stddev if stddev else F.lit(0.0)).alias(
                name
            )
            for name, stddev in self.deviations.items()
        ]

    def in_stored_units(self, coefficients: np.ndarray) -> dict[str, float]:
        """Convert standardised coefficients to effects per unit of the original columns."""
        return {
            name: float(c / self.deviations[name])
            for name, c in zip(self.means, coefficients, strict=True)
        }
