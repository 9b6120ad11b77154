"""Principal components of a feature table."""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame

# Variances this close to zero are rounding errors.
NO_VARIANCE = 1e-9

SCHEMA = "component int, variance double, share double, cumulative_share double, loadings array<double>"


def principal_components(scaled: DataFrame, constant: list[bool], features: str = "features") -> DataFrame:
    """Components of standard-scaled feature arrays, by falling variance.

    Scaled features have variance 1, so their covariances are the
    correlations, which Spark computes in one pass over the rows; only that
    matrix of features by features reaches the driver.  ``constant`` tells which
    features never vary; they carry no variance.  Fewer than two rows have no
    components.
    """
    spark = scaled.sparkSession
    if scaled.limit(2).count() < 2:
        return spark.createDataFrame([], SCHEMA)
    matrix = Correlation.corr(scaled.select(array_to_vector(features).alias("vec")), "vec").first()[0].toArray()
    varies = ~np.array(constant)
    matrix = np.where(np.outer(varies, varies), matrix, 0.0)
    variances, loadings = np.linalg.eigh(matrix)
    variances, loadings = variances[::-1], loadings.T[::-1]
    variances = np.where(np.abs(variances) < NO_VARIANCE, 0.0, variances)
    total = variances.sum()
    shares = variances / total if total else [None] * len(variances)
    rows = [(i + 1, float(v), None if s is None else float(s), None if s is None else float(np.sum(shares[:i + 1])), weights.tolist())
            for i, (v, s, weights) in enumerate(zip(variances, shares, loadings))]
    return spark.createDataFrame(rows, SCHEMA)
