"""Maximal clique enumeration."""

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_size, col, collect_list, count, expr

from kithgraph import settings
from kithgraph.operators import triangles
from kithgraph.operators.network import Network
from kithgraph.storage.scratch import AppendableTable, ScratchTable, temporary_tables

Batches = Iterator[pa.RecordBatch]

_ROWS_PER_BATCH = 10_000
# A branch of the search tree rooted at `low`. `rest` holds the other members of the current clique
# and `tried` the excluded vertices. The remaining edges are adjacency lists from each `middle` to
# its `highs`, and are null once the branch is complete.
_BRANCH_SCHEMA = (
    "low bigint, rest array<bigint>, tried array<bigint>, "
    "middle array<bigint>, highs array<array<bigint>>"
)


def find_maximal_cliques(network: Network, min_size: int) -> DataFrame:
    """Return maximal cliques of at least `min_size` users as sorted `members` and `member_count`.

    Each clique is enumerated from its lowest-ranked member, among that user's few higher-ranked
    neighbours (see `triangles`), so no task loads a hub's full adjacency list. A clique that a
    lower-ranked user could extend equals the `rest` of that user's clique, so a single anti join
    removes it.

    Each search has a step limit. Branches still open at the limit are repartitioned across all
    tasks for another pass, which spreads a dense neighbourhood over the whole cluster.
    """
    if min_size < 3:
        raise ValueError("a group needs at least 3 members")
    # The search is expensive relative to its input size, so partitions must not be coalesced.
    num_partitions = settings.get_shuffle_partitions(network.spark)
    search = _make_clique_search(min_size - 1, settings.slice_rows(network.spark))
    branch_table = AppendableTable(network.spark, _BRANCH_SCHEMA)

    def run_pass(branches: DataFrame) -> ScratchTable:
        return branch_table.add(
            branches.mapInArrow(search, _BRANCH_SCHEMA), open=count("middle")
        )

    with temporary_tables():
        latest = run_pass(_initial_branches(network, min_size, num_partitions))
    while latest.figures["open"]:
        latest = run_pass(
            latest.frame.where("middle IS NOT NULL").repartition(
                num_partitions, "low", "rest"
            )
        )

    completed = branch_table.read().where("middle IS NULL")
    cliques = completed.selectExpr("sort_array(array_append(rest, low)) AS ids")
    maximal = cliques.join(
        completed.selectExpr("rest AS ids").distinct(), "ids", "left_anti"
    )
    return maximal.selectExpr(
        "array_join(CAST(ids AS array<string>), ',') AS members",
        "size(ids) AS member_count",
    )


def _initial_branches(
    network: Network, min_size: int, num_partitions: int
) -> DataFrame:
    """Build a root branch for each user with enough edges among their higher-ranked neighbours."""
    fans = triangles.find_triangle_fans(
        network, triangles.build_oriented_adjacency(network)
    )
    fan = expr("if(size(highs) > 0, struct(middle, highs), NULL)")
    empty_ids = array().cast("array<bigint>")
    return (
        fans.select("low", "middle", "highs")
        .repartition(num_partitions, "low")
        .groupBy("low")
        .agg(collect_list(fan).alias("fans"), F.sum(array_size("highs")).alias("links"))
        .where(col("links") >= (min_size - 1) * (min_size - 2) // 2)
        .select(
            "low",
            empty_ids.alias("rest"),
            empty_ids.alias("tried"),
            "fans.middle",
            "fans.highs",
        )
    )


def _make_clique_search(min_size: int, max_steps: int) -> Callable[[Batches], Batches]:
    """Build a `mapInArrow` function that runs Bron-Kerbosch with pivoting on each branch.

    Each branch is expanded for at most `max_steps` steps. The function is a closure so that it is
    serialized with the job, and executors do not need this package installed.
    """

    def expand_branch(branch: dict) -> Iterator[dict]:
        adjacency: dict[int, set[int]] = defaultdict(set)
        for middle, highs in zip(branch["middle"], branch["highs"], strict=True):
            adjacency[middle].update(highs)
            for high in highs:
                adjacency[high].add(middle)
        low = branch["low"]
        excluded = set(branch["tried"])
        steps_left = max_steps
        stack = [(branch["rest"], adjacency.keys() - excluded, excluded)]
        while stack:
            clique, candidates, excluded = stack.pop()
            if len(clique) + len(candidates) < min_size:
                continue
            vertices = candidates | excluded
            if not vertices:
                yield {"low": low, "rest": sorted(clique)}
            elif candidates and steps_left:
                steps_left -= 1
                pivot = max(
                    vertices, key=lambda user: len(adjacency[user] & candidates)
                )
                for user in candidates - adjacency[pivot]:
                    neighbours = adjacency[user]
                    stack.append(
                        (
                            [*clique, user],
                            candidates & neighbours,
                            excluded & neighbours,
                        )
                    )
                    candidates.remove(user)
                    excluded.add(user)
            elif candidates:
                middle = list(candidates)
                highs = [list(adjacency[user] & vertices) for user in middle]
                yield dict(
                    low=low,
                    rest=clique,
                    tried=list(excluded),
                    middle=middle,
                    highs=highs,
                )

    def search_partition(batches: Batches) -> Batches:
        id_list = pa.list_(pa.int64())
        fields = dict(
            low=pa.int64(),
            rest=id_list,
            tried=id_list,
            middle=id_list,
            highs=pa.list_(id_list),
        )
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        results = chain.from_iterable(map(expand_branch, rows))
        while chunk := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, pa.schema(fields))

    return search_partition
