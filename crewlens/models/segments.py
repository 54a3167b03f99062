"""Well-being segmentation using k-means on the five survey scores.

Five scores on a four-point scale have only 1,024 combinations. Spark counts the employees per
combination, the driver clusters those weighted points, and the assignments are joined back. This
is equivalent to k-means on all employees, but takes two passes regardless of row count.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewlens.domain import EMPLOYEE_NUMBER, SCORE_COLUMNS
from crewlens.functions.scores import all_scores_valid
from crewlens.models.fitting import NotConverged
from crewlens.sources.scratch import materialize
from crewlens.warehouse.workforce import Workforce

# Lower bin edges for the baseline segmentation by total score. It also initialises one k-means
# run, so the fitted segments never have higher inertia than the baseline.
INITIAL_SCORE_CUTOFFS = (12, 14, 16)
NUM_SEGMENTS = len(INITIAL_SCORE_CUTOFFS) + 1
RANDOM_STARTS = 10
MAX_ITERATIONS = 1000


def segment_employees(workforce: Workforce, seed: int = 0) -> DataFrame:
    """Return the segment and centroid distance of each active employee with five valid scores.

    Segments are numbered in ascending order of their centroid's total score.
    """
    employees_df = materialize(
        workforce.active(*SCORE_COLUMNS).filter(all_scores_valid())
    )
    counts_df = employees_df.groupBy(*SCORE_COLUMNS).count()
    score_counts = np.array(sorted(counts_df.collect()), dtype=float).reshape(
        -1, len(SCORE_COLUMNS) + 1
    )
    points = score_counts[:, :-1]
    weights = score_counts[:, -1]
    segment_no, distance = _cluster(points, weights, seed) if len(points) else ([], [])

    assignments = {
        name: points[:, index].astype("int32")
        for index, name in enumerate(SCORE_COLUMNS)
    }
    assignments["segment_no"] = np.array(segment_no, dtype="int32")
    assignments["distance"] = np.array(distance, dtype=float)
    lookup_df = F.broadcast(workforce.spark.createDataFrame(pa.table(assignments)))
    return employees_df.join(lookup_df, list(SCORE_COLUMNS)).select(
        EMPLOYEE_NUMBER, *assignments
    )


def _cluster(
    points: np.ndarray, weights: np.ndarray, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's segment number and centroid distance from the lowest-inertia run."""
    rng = np.random.default_rng(seed)
    initial_labels = [np.digitize(points.sum(axis=1), INITIAL_SCORE_CUTOFFS)]
    initial_labels += [
        rng.integers(NUM_SEGMENTS, size=len(points)) for _ in range(RANDOM_STARTS)
    ]
    point_centroids = min(
        (
            _centres(points, weights, _run_kmeans(points, weights, labels))
            for labels in initial_labels
        ),
        key=lambda centroids: weights @ ((points - centroids) ** 2).sum(axis=1),
    )
    sort_keys = np.column_stack([point_centroids.sum(axis=1), point_centroids])
    _, segment_index = np.unique(sort_keys, axis=0, return_inverse=True)
    return segment_index + 1, np.linalg.norm(points - point_centroids, axis=1)


def _run_kmeans(
    points: np.ndarray, weights: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Run Lloyd's algorithm, reseeding empty clusters with the points that add most inertia."""
    for _ in range(MAX_ITERATIONS):
        point_centroids = _centres(points, weights, labels)
        centroids = np.unique(point_centroids, axis=0)
        reseed_indices = np.argsort(
            -weights * ((points - point_centroids) ** 2).sum(axis=1), kind="stable"
        )
        centroids = np.vstack(
            [centroids, points[reseed_indices[: NUM_SEGMENTS - len(centroids)]]]
        )
        new_labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        if np.array_equal(new_labels, labels):
            return labels
        labels = new_labels
    raise NotConverged(f"The segments still moved after {MAX_ITERATIONS} iterations")


def _centres(points: np.ndarray, weights: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the weighted centroid of each point's cluster."""
    membership = (labels[:, None] == np.arange(NUM_SEGMENTS)) * weights[:, None]
    return (membership.T @ points)[labels] / membership.sum(axis=0)[labels, None]
