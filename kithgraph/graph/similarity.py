"""Find users with similar friend lists using MinHash locality-sensitive hashing (LSH)."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, count, expr

from kithgraph import settings
from kithgraph.operators import mutual
from kithgraph.operators.network import Network
from kithgraph.operators.pairs import PAIR_KEYS
from kithgraph.operators.skew import self_join
from kithgraph.storage.scratch import materialize, save_scratch_table

_MINHASHES_PER_BAND = 4

# Require this many distinct friends per band, so one or two hubs cannot create a skewed bucket.
_MIN_DISTINCT_MINHASHES = 3

# The minimum mutual friend count assumed when sizing the bands, and the probability that four
# MinHash samples from that many friends contain enough distinct values.
_MIN_MUTUAL_FRIENDS = 4
_DISTINCT_MINHASH_PROBABILITY = 168 / 256


def similar_friend_lists(
    network: Network,
    min_similarity: float,
    min_friends: int,
    false_negative_rate: float = 0.02,
) -> DataFrame:
    """Return pairs with a Jaccard `similarity` of at least `min_similarity`, with `mutual_count`.

    Users whose MinHash signatures match in a full band become candidate pairs, which are then
    verified exactly. A pair at the threshold is missed with probability at most
    `false_negative_rate`.
    """
    if math.ceil(min_friends * min_similarity) < _MIN_MUTUAL_FRIENDS:
        raise ValueError(
            f"these thresholds allow pairs with under {_MIN_MUTUAL_FRIENDS} shared friends"
        )
    band_match_prob = (
        min_similarity**_MINHASHES_PER_BAND * _DISTINCT_MINHASH_PROBABILITY
    )
    num_bands = math.ceil(math.log(false_negative_rate) / math.log(1 - band_match_prob))
    buckets = save_scratch_table(_lsh_buckets(network, num_bands, min_friends))
    candidates = materialize(
        self_join(buckets.frame, ["bucket"])
        .select("a.*", "b.*")
        .toDF("user_a", "size_a", "user_b", "size_b")
        .where(
            expr("least(size_a, size_b) / greatest(size_a, size_b)") >= min_similarity
        )
        .distinct()
    )
    buckets.discard()
    mutual_counts = mutual.count_mutual_friends(
        mutual.intersect_friend_lists(network, candidates)
    )
    scored_pairs = candidates.join(mutual_counts, PAIR_KEYS).selectExpr(
        *PAIR_KEYS,
        "mutual_count",
        "mutual_count / (size_a + size_b - mutual_count) AS similarity",
    )
    return scored_pairs.where(col("similarity") >= min_similarity)


def _lsh_buckets(network: Network, num_bands: int, min_friends: int) -> DataFrame:
    """Return one `(user_id, friend_count, bucket)` row per user and valid band."""
    band = expr(f"explode(sequence(1, {num_bands}))")
    hash_exprs = [
        f"xxhash64(band, {seed}, friend_id)" for seed in range(_MINHASHES_PER_BAND)
    ]
    is_hub = network.hubs.slices("user_id") > 1
    # Collect each friend list before exploding by band, so the copies are never grouped or shuffled.
    minhash_exprs = [
        f"array_min(transform(friends, friend_id -> struct({hash_expr}, friend_id AS id))).id"
        for hash_expr in hash_exprs
    ]
    signatures = (
        network.entries.where(~is_hub)
        .repartition(settings.get_shuffle_partitions(network.spark), "user_id")
        .groupBy("user_id")
        .agg(
            collect_list("friend_id").alias("friends"), count("*").alias("friend_count")
        )
        .where(f"friend_count >= {min_friends}")
        .withColumn("band", band)
        # The generator stops the optimizer from recomputing the MinHashes at every reference.
        .withColumn(
            "picks", expr(f"explode_outer(array(array({', '.join(minhash_exprs)})))")
        )
        .drop("friends")
    )
    if network.hubs:
        hub_minhash_sql = ", ".join(
            f"min_by(friend_id, {hash_expr})" for hash_expr in hash_exprs
        )
        signatures = signatures.unionByName(
            network.entries.where(is_hub)
            .withColumn("band", band)
            .groupBy("user_id", "band")
            .agg(
                expr(f"array({hub_minhash_sql}) AS picks"),
                expr("count(*) AS friend_count"),
            )
        )
    valid_bands = signatures.where(
        f"friend_count >= {min_friends} AND size(array_distinct(picks)) >= {_MIN_DISTINCT_MINHASHES}"
    )
    return valid_bands.selectExpr(
        "user_id", "friend_count", "xxhash64(band, picks) AS bucket"
    )
