"""Helpers that fit models to convergence or raise an error."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame

from musterbook.errors import ConvergenceError

# Far more than a well-behaved fit needs. Reaching this limit raises instead of returning an unconverged model.
MOST_ITERATIONS = 1_000


def fit_kmeans(
    df: DataFrame, num_clusters: int, tolerance: float, seed: int = 0, **options: str
) -> KMeansModel:
    """Fit ``num_clusters`` centroids to the ``features`` column until none moves by more than ``tolerance``."""
    # The block solver fails if two initial centroids are identical.
    estimator = KMeans(
        k=num_clusters,
        seed=seed,
        solver="row",
        maxIter=MOST_ITERATIONS,
        tol=tolerance,
        **options,
    )
    model = estimator.fit(df)
    check_convergence("k-means", model.summary.numIter)
    return model


def check_convergence(method: str, iterations: int) -> None:
    """Raise ``ConvergenceError`` if a fit reached the iteration limit."""
    if iterations >= MOST_ITERATIONS:
        raise ConvergenceError(
            f"{method} has not settled after {iterations} iterations"
        )
