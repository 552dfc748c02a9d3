"""Cluster users into segments with similar friendship patterns."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, expr, lit, log

from kithgraph.learning.fitting import fit_to_convergence, feature_vector
from kithgraph.operators.network import Network
from kithgraph.operators.ties import compute_clustering_coefficients
from kithgraph.storage.scratch import save_scratch_table

SEGMENT_FEATURES = ["log_friends", "log_friends_of_friends", "clustering"]


def standardize_features(network: Network) -> DataFrame:
    """Return each user's `friend_count` and z-scored `SEGMENT_FEATURES` (0 if constant)."""
    avg_friend_degrees = (
        network.attach(network.entries, network.friend_counts, "friend_id")
        .groupBy("user_id")
        .agg(log(avg("friend_count")).alias("log_friends_of_friends"))
    )
    features_df = compute_clustering_coefficients(network).join(
        avg_friend_degrees, "user_id"
    )
    moments = {
        name: expr(
            f"array(avg({name}), if(min({name}) < max({name}), stddev_pop({name}), 0))"
        )
        for name in SEGMENT_FEATURES
    }
    feature_table = save_scratch_table(
        features_df.withColumn("log_friends", log("friend_count")), **moments
    )

    def z_score(feature: str) -> Column:
        mean, stddev = feature_table.figures[feature]
        return ((col(feature) - mean) / stddev if stddev else lit(0.0)).alias(feature)

    return feature_table.frame.select(
        "user_id", "friend_count", *map(z_score, SEGMENT_FEATURES)
    )


def user_segments(network: Network, num_segments: int, num_restarts: int) -> DataFrame:
    """Assign each user a `segment` using the lowest-cost k-means model of `num_restarts` runs.

    Segments are numbered from 0 in ascending order of friend count.
    """
    users = standardize_features(network)
    # Many users have identical features, so fit on distinct points weighted by their counts.
    points = save_scratch_table(users.groupBy(SEGMENT_FEATURES).count())
    if points.rows < 2:
        return users.selectExpr("user_id", "friend_count", "0 AS segment")
    train_df = points.frame.select(feature_vector(SEGMENT_FEATURES), "count")
    models = [
        fit_to_convergence(
            KMeans(k=num_segments, weightCol="count", tol=1e-3, seed=seed), train_df
        )
        for seed in range(num_restarts)
    ]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    distance_exprs = [
        " + ".join(
            f"pow({name} - {coord}D, 2)"
            for name, coord in zip(SEGMENT_FEATURES, centroid, strict=True)
        )
        for centroid in sorted(
            centroid.tolist() for centroid in best_model.clusterCenters()
        )
    ]
    return users.withColumn(
        "distances", expr(f"array({', '.join(distance_exprs)})")
    ).selectExpr(
        "user_id",
        "friend_count",
        "int(array_position(distances, array_min(distances)) - 1) AS segment",
    )
