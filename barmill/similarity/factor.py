"""The common market factor: the first principal component of the tickers' return profiles."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from barmill.similarity.matrices import sum_over_batches, to_matrix
from barmill.similarity.profiles import Profiles


def _first_principal_component(profiles: Profiles) -> tuple[np.ndarray, float]:
    """Return the unit vector maximizing mean squared correlation with the profiles, and its explained variance ratio."""
    if not profiles.count:
        return np.zeros(profiles.width), 0.0
    sums = sum_over_batches(
        profiles.rows,
        "profile",
        lambda matrix: np.vstack([matrix.T @ matrix, matrix.sum(axis=0)]),
        (profiles.width + 1, profiles.width),
    )
    eigenvalues, eigenvectors = np.linalg.eigh(sums[:-1])
    factor = eigenvectors[:, -1]
    return (factor if factor @ sums[-1] >= 0 else -factor), float(
        eigenvalues[-1]
    ) / profiles.count


def factor_loadings(profiles: Profiles) -> DataFrame:
    """Return each ticker's correlation with the market factor, and the factor's explained variance ratio.

    The days-by-days Gram matrix is computed in one pass and has at most 366 rows regardless of the number of tickers.
    """
    factor, explained_variance_ratio = _first_principal_component(profiles)

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "ticker": batch["ticker"],
                    "loading": to_matrix(batch["profile"]) @ factor,
                }
            )

    loadings_df = profiles.rows.mapInArrow(project, "ticker string, loading double")
    return loadings_df.withColumn("explained_share", lit(explained_variance_ratio))
