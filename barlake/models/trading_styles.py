"""Cluster symbols into trading styles by median absolute return, intraday range and liquidity."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.errors import NotConvergedError
from barlake.operators.features import with_bar_return
from barlake.operators.series import MIN_RETURNS
from barlake.sources.scratch import materialize_with_count

FEATURES = ["typical_move", "mean_range", "log_turnover"]

# With at least this many symbols, a clustering must have no empty clusters, leave at most MAX_RESIDUAL of the
# variance unexplained, and assign at least MIN_CONVERGED_FRACTION of the symbols to their nearest centroid.
MIN_SYMBOLS_FOR_QUALITY_CHECK = 50
MAX_RESIDUAL = 0.4
MIN_CONVERGED_FRACTION = 0.97


def style_features(bars: DataFrame) -> DataFrame:
    """Compute the three clustering features for each symbol with enough returns."""
    return (
        with_bar_return(bars)
        .groupBy("symbol")
        .agg(
            F.expr("median(abs(bar_return)) AS typical_move"),
            F.expr("avg((high - low) / close) AS mean_range"),
            F.expr("avg(ln(close * volume)) AS log_turnover"),
            F.expr("count(bar_return) AS n_returns"),
        )
        .where(F.col("n_returns") >= MIN_RETURNS)
        .drop("n_returns")
    )


def cluster_styles(
    bars: DataFrame,
    n_styles: int = 5,
    max_residual: float = MAX_RESIDUAL,
    max_attempts: int = 20,
) -> DataFrame:
    """Return ``style_features`` with a ``cluster`` from k-means on the standardised features.

    Each fit is evaluated on all symbols and retried with a new seed until it passes the quality checks. Raises
    ``NotConvergedError`` if none passes within ``max_attempts``, which indicates that the data has no such clusters.
    """
    features, n_symbols = materialize_with_count(style_features(bars))
    feature_stats = features.select(
        *(F.struct(F.avg(name), F.stddev_pop(name)) for name in FEATURES)
    ).first()
    scaled = [
        (F.col(name) - mean) / stddev
        for name, (mean, stddev) in zip(FEATURES, feature_stats)
        if stddev
    ]
    if not scaled:
        return features.withColumn("cluster", F.lit(0))

    points = features.withColumn("point", F.array(*scaled)).withColumn(
        "features", array_to_vector("point")
    )
    for seed in range(max_attempts):
        model = KMeans(
            k=n_styles, seed=seed, maxIter=100, tol=0.005, predictionCol="cluster"
        ).fit(points)
        clustered = model.transform(points)
        n_clusters, residual, converged_fraction = _evaluate_clustering(
            clustered, len(scaled)
        )
        if n_symbols < MIN_SYMBOLS_FOR_QUALITY_CHECK or (
            n_clusters == n_styles
            and residual <= max_residual
            and converged_fraction >= MIN_CONVERGED_FRACTION
        ):
            return clustered.drop("point", "features")
    raise NotConvergedError(
        f"No good clustering in {max_attempts} starts: the last used {n_clusters} styles, left {residual:.0%} of the"
        f" variance and had {converged_fraction:.0%} of the symbols nearest their own"
    )


def _evaluate_clustering(
    clustered: DataFrame, n_features: int
) -> tuple[int, float, float]:
    """Return the cluster count, unexplained variance ratio and fraction of points nearest their own centroid."""
    centroid_expr = F.array(
        *(F.avg(F.col("point")[axis]) for axis in range(n_features))
    )
    distances = {
        cluster: sum(
            (F.col("point")[axis] - value) ** 2 for axis, value in enumerate(centroid)
        )
        for cluster, centroid in clustered.groupBy("cluster")
        .agg(centroid_expr)
        .collect()
    }
    assigned_distance = F.coalesce(
        *(
            F.when(F.col("cluster") == cluster, distance)
            for cluster, distance in distances.items()
        )
    )
    is_converged = assigned_distance <= F.array_min(F.array(*distances.values()))
    return (
        len(distances),
        *clustered.agg(
            F.avg(assigned_distance) / n_features, F.avg(is_converged.cast("int"))
        ).first(),
    )
