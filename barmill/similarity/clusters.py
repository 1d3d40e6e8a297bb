"""K-means clustering of tickers by return profile."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, struct

from barmill.similarity.k_means import (
    assign_to_centres,
    squared_distances,
    fit_centres,
    nearest_centre,
)
from barmill.similarity.matrices import to_matrix
from barmill.similarity.profiles import Profiles

NUM_CLUSTERS = 11

# Clustering has converged when at most this fraction of profiles is closer to another cluster's mean.
_MAX_REASSIGNED_FRACTION = 0.005
_DISTANCE_TOLERANCE = 1e-10
_SAME_PROFILE_TOLERANCE = 1e-14


def _assign_clusters(
    profiles: Profiles, centres: np.ndarray, means: np.ndarray
) -> DataFrame:
    """Return each profile's nearest centre, squared distance to that cluster's mean, and whether another mean is closer."""

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = to_matrix(batch["profile"])
            cluster = nearest_centre(matrix, centres).astype(np.int32)
            distance = ((matrix - means[cluster]) ** 2).sum(axis=1)
            has_closer_mean = (
                squared_distances(matrix, means).min(axis=1)
                < distance - _DISTANCE_TOLERANCE
            )
            columns = {
                "ticker": batch["ticker"],
                "cluster": cluster,
                "distance": distance,
                "restless": has_closer_mean,
            }
            yield pa.record_batch(columns)

    return profiles.rows.mapInArrow(
        assign, "ticker string, cluster int, distance double, restless boolean"
    )


def cluster_profiles(profiles: Profiles, num_clusters: int = NUM_CLUSTERS) -> DataFrame:
    """Return each ticker's ``cluster`` and its squared ``distance`` to the cluster's mean profile.

    The initial fit may stop early or leave a cluster empty, so iteration continues until assignments
    converge. An empty cluster is reseeded with the profile farthest from its cluster's mean.
    """
    centres = means = np.empty((0, profiles.width))
    next_centres = (
        fit_centres(profiles.rows, num_clusters, profiles.width)
        if profiles.count
        else None
    )
    while next_centres is not None:
        centres, means, _ = assign_to_centres(profiles.rows, next_centres)
        assigned_df = _assign_clusters(profiles, centres, means)
        num_to_reassign, farthest = assigned_df.agg(
            count_if("restless"), F.max(struct("distance", "ticker"))
        ).first()
        if len(means) < num_clusters and farthest.distance > _SAME_PROFILE_TOLERANCE:
            farthest_profile = (
                profiles.rows.filter(col("ticker") == farthest.ticker).first().profile
            )
            next_centres = np.vstack([means, farthest_profile])
        else:
            next_centres = (
                means
                if num_to_reassign > profiles.count * _MAX_REASSIGNED_FRACTION
                else None
            )
    return _assign_clusters(profiles, centres, means).drop("restless")
