"""Range partitioning of numeric ids, with fixed boundaries computed from the id column alone."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame

_SAMPLES_PER_RANGE = 64


@dataclass(frozen=True)
class IdRanges:
    """Id ranges with roughly equal row counts. Sampling affects only how balanced they are."""

    cuts: tuple[float, ...]

    @classmethod
    def of(cls, df: DataFrame, n_ranges: int) -> IdRanges:
        """Split the ``id`` column into up to ``n_ranges`` ranges, with a minimum of two."""
        ids_df = df.select("id").filter("id IS NOT NULL")
        sampled_df = ids_df.filter(
            f"pmod(xxhash64(id), {ids_df.count() + 1}) < {_SAMPLES_PER_RANGE * n_ranges}"
        )
        sample = np.sort(
            sampled_df.selectExpr("double(id)").distinct().toArrow()[0].to_numpy()
        )
        if not len(sample):
            return cls((0.0,))
        n_ranges = max(n_ranges, 2)
        return cls(
            tuple(
                np.unique(
                    sample[np.arange(1, n_ranges) * len(sample) // n_ranges]
                ).tolist()
            )
        )

    def __len__(self) -> int:
        return len(self.cuts) + 1

    def assign(self, df: DataFrame) -> DataFrame:
        """Add a zero-based ``id_range`` column that increases with ``id``. Null ids map to 0."""
        bucketizer = Bucketizer(
            splits=[-math.inf, *self.cuts, math.inf],
            inputCol="id_value",
            outputCol="id_range",
        )
        bucketed_df = bucketizer.transform(
            df.selectExpr("*", "nvl(id, double('-inf')) AS id_value")
        )
        return bucketed_df.selectExpr(*df.columns, "int(id_range) AS id_range")
