"""Tables maintained incrementally from the change logs.

Each row records the change that wrote it, and deletes are kept as tombstones. The latest change
wins regardless of its position in the log, so batches can be replayed or arrive out of order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit, max_by, struct

from kithgraph.functions.ids import ordered_pair
from kithgraph.operators import triangles
from kithgraph.operators.network import Network
from kithgraph.operators.ordered import OrderedGroups
from kithgraph.operators.pairs import ENTRY_KEYS, PAIR_KEYS, symmetrize_pairs
from kithgraph.operators.profiles import ADDRESS_COLUMNS
from kithgraph.operators.stored_lists import StoredFriendLists, lookup_rows_by_key
from kithgraph.sources.profiles import DETAIL_FIELD_INDEXES
from kithgraph.storage.folders import Folder
from kithgraph.storage.keyed import KeyedTable
from kithgraph.storage.scratch import materialize, save_scratch_table

CHANGE_COLUMNS_SCHEMA = "changed_at timestamp, change_id bigint"

# Last write wins, with ties going to the higher id. Any change overrides an initially loaded row.
CHANGE_ORDER_KEY = "struct(changed_at, change_id)"


def _get_latest_changes(
    changes_df: DataFrame, keys: Sequence[str], *value_cols: str
) -> DataFrame:
    latest = F.max(struct("changed_at", "change_id", *value_cols))
    return (
        changes_df.groupBy(*keys).agg(latest.alias("latest")).select(*keys, "latest.*")
    )


def get_latest_friendship_states(changes_df: DataFrame) -> DataFrame:
    """Return the latest valid change per pair: `changed_at`, `change_id` and `are_friends`."""
    are_friends = expr("change_type = 'add' AS are_friends")
    keyed_df = changes_df.select(
        *ordered_pair(*ENTRY_KEYS), "changed_at", "change_id", are_friends
    )
    return _get_latest_changes(keyed_df, PAIR_KEYS, "are_friends")


def get_latest_profile_states(changes_df: DataFrame) -> DataFrame:
    """Return the latest valid change per user: `changed_at`, `change_id`, `deleted` and details."""
    flagged_df = changes_df.withColumn("deleted", col("change_type") == "delete")
    return _get_latest_changes(
        flagged_df, ["user_id"], "deleted", *DETAIL_FIELD_INDEXES
    )


def get_rejected_changes_table(folder: Folder, change_log_df: DataFrame) -> KeyedTable:
    """Return the table of invalid changes, keyed by `change_id`, with their rejection `reason`."""
    return KeyedTable(
        folder, f"{change_log_df.schema.toDDL()}, reason string", ["change_id"]
    )


class StoredEntries:
    """Friend lists stored as one row per `(user_id, friend_id)` entry."""

    def __init__(self, folder: Folder):
        schema = f"user_id bigint, friend_id bigint, are_friends boolean, {CHANGE_COLUMNS_SCHEMA}"
        self.table = KeyedTable(folder, schema, ENTRY_KEYS, CHANGE_ORDER_KEY)

    def load(self, entries_df: DataFrame) -> None:
        """Load distinct entries as the initial snapshot."""
        self.table.merge(entries_df.withColumn("are_friends", lit(True)))

    def apply(self, changes_df: DataFrame) -> None:
        """Merge valid changes, applying each to both directions of the friendship."""
        self.table.merge(symmetrize_pairs(get_latest_friendship_states(changes_df)))

    def read(self) -> DataFrame:
        return self.table.read().where("are_friends").select(*ENTRY_KEYS, "changed_at")


class StoredProfiles:
    """A table with one current profile per user."""

    def __init__(self, folder: Folder):
        details_ddl = ", ".join(f"{name} string" for name in DETAIL_FIELD_INDEXES)
        schema = (
            f"user_id bigint, {details_ddl}, deleted boolean, {CHANGE_COLUMNS_SCHEMA}"
        )
        self.table = KeyedTable(folder, schema, ["user_id"], CHANGE_ORDER_KEY)

    def load(self, current_profiles_df: DataFrame) -> None:
        """Load one profile per user as the initial snapshot."""
        self.table.merge(current_profiles_df.withColumn("deleted", lit(False)))

    def apply(self, changes_df: DataFrame) -> None:
        """Merge valid changes. An upsert replaces the whole profile."""
        self.table.merge(get_latest_profile_states(changes_df))

    def read(self) -> DataFrame:
        active_df = self.table.read().where("NOT deleted")
        return active_df.select("user_id", *DETAIL_FIELD_INDEXES, "changed_at")


class StoredMutualCounts:
    """A table of mutual friend counts per friendship. A removed friendship has a null count.

    Each row also keeps the `old_count` it replaced, so a revision's folder doubles as the change
    log of that merge. Adjacency lists of all past and present friends are stored with the table.
    """

    def __init__(self, folder: Folder):
        counts_ddl = "mutual_count bigint, old_count bigint"
        schema = f"user_a bigint, user_b bigint, {counts_ddl}, {CHANGE_COLUMNS_SCHEMA}"
        self.table = KeyedTable(folder, schema, PAIR_KEYS)
        self._lists = StoredFriendLists(folder / "_friend_lists")

    def load(self, network: Network) -> None:
        """Compute the counts for the whole network and store them as the first revision."""
        counts_df = network.friendships.join(
            triangles.compute_mutual_counts(network), PAIR_KEYS, "left"
        )
        self.table.merge(counts_df.fillna(0, ["mutual_count"]), revision=0)
        self._lay_out_lists()

    def apply(self, states_df: DataFrame, revision: int | None = None) -> DataFrame:
        """Merge the latest friendship states; return `old_count` and `new_count` where they differ.

        `states_df` is the output of `get_latest_friendship_states`. Only triangles with an added
        or removed edge are affected, and their third vertex is in the shorter of that edge's two
        adjacency lists. Only the edges of those triangles are read, so the cost of a change
        involving a hub is proportional to the size of the other user's list.
        """
        self._lay_out_lists()
        states_df = materialize(states_df)
        batch_pairs_df = _merge_newer_states(
            lookup_rows_by_key(self.table, states_df.select(PAIR_KEYS)), states_df
        )
        changed_edges_df = materialize(
            batch_pairs_df.where("are_friends = (old_count IS NULL)")
        )
        self._lists.add(changed_edges_df.where("are_friends"))
        candidate_edges_df = (
            self._lists.walk(changed_edges_df.select(PAIR_KEYS))
            .withColumn("end", explode(array("user_id", "longer")))
            .select(ordered_pair("end", "friend_id"))
        )
        stored_df = lookup_rows_by_key(
            self.table, candidate_edges_df.union(states_df.select(PAIR_KEYS))
        )
        merged_df = materialize(_merge_newer_states(stored_df, states_df))
        tagged_edges_df = merged_df.where(
            "old_count IS NOT NULL OR are_friends"
        ).selectExpr(
            *PAIR_KEYS, "tinyint(int(are_friends) - int(old_count IS NOT NULL)) AS step"
        )
        new_count = expr(
            "if(are_friends, ifnull(old_count, 0) + ifnull(gained, 0), NULL)"
        )
        updates_table = save_scratch_table(
            merged_df.join(
                _compute_mutual_count_deltas(Network(tagged_edges_df)),
                PAIR_KEYS,
                "left",
            )
            .where("is_newer OR gained != 0")
            .withColumn("mutual_count", new_count)
        )
        if updates_table.rows or revision is not None:
            self.table.merge(updates_table.frame, revision)
        changed_counts_df = updates_table.frame.where(
            "old_count IS DISTINCT FROM mutual_count"
        )
        return changed_counts_df.selectExpr(
            *PAIR_KEYS, "old_count", "mutual_count AS new_count"
        )

    def read(self) -> DataFrame:
        return (
            self.table.read()
            .where("mutual_count IS NOT NULL")
            .select(*PAIR_KEYS, "mutual_count")
        )

    def _lay_out_lists(self) -> None:
        if not self._lists.exists():
            self._lists.add(self.read())


def _merge_newer_states(stored_df: DataFrame, states_df: DataFrame) -> DataFrame:
    """Return each pair's `old_count` and its state, taking the incoming change if it `is_newer`."""
    order_key = expr(CHANGE_ORDER_KEY)
    old_df = stored_df.select(
        *PAIR_KEYS, col("mutual_count").alias("old_count"), order_key.alias("old")
    )
    new_df = states_df.select(*PAIR_KEYS, "are_friends", order_key.alias("new"))
    is_newer = expr("old IS NULL OR ifnull(new > old, false)")
    return (
        old_df.join(new_df, PAIR_KEYS, "full")
        .withColumn("is_newer", is_newer)
        .selectExpr(
            *PAIR_KEYS,
            "old_count",
            "is_newer",
            "if(is_newer, are_friends, old_count IS NOT NULL) AS are_friends",
            "if(is_newer, new, old).changed_at AS changed_at",
            "if(is_newer, new, old).change_id AS change_id",
        )
    )


def _compute_mutual_count_deltas(network: Network) -> DataFrame:
    """Return each pair's count delta as `gained`, given each edge's `step`: 1 added, -1 removed."""
    step_cols = "low_middle, low_high, middle_high"
    exists_after = f"least({step_cols}) >= 0"
    existed_before = f"greatest({step_cols}) <= 0"
    changed_triangles_df = (
        triangles.triangles(network, "step")
        .selectExpr(
            *triangles.VERTEX_COLUMNS,
            f"int({exists_after}) - int({existed_before}) AS gained",
        )
        .where("gained != 0")
    )
    return (
        triangles.explode_triangle_edges(changed_triangles_df, "gained")
        .groupBy(PAIR_KEYS)
        .agg(F.sum("gained").alias("gained"))
    )


def build_address_history(
    current_profiles_df: DataFrame, changes_df: DataFrame
) -> DataFrame:
    """Build an SCD Type 2 address history for each user from the profiles and valid changes.

    A version runs from `valid_from` (null: since the snapshot) to `valid_to` (null: still current).
    """
    snapshot_df = current_profiles_df.select(
        "user_id",
        lit(None).cast("timestamp").alias("valid_from"),
        struct(lit(True).alias("known"), *ADDRESS_COLUMNS).alias("address"),
    )
    address = struct((col("change_type") == "upsert").alias("known"), *ADDRESS_COLUMNS)
    address_changes_df = changes_df.groupBy("user_id", "changed_at").agg(
        max_by(address, "change_id")
    )
    versions = (
        OrderedGroups.store(
            snapshot_df.union(address_changes_df), ["user_id"], ["valid_from"]
        )
        .with_previous("before", col("address"))
        .where("address IS DISTINCT FROM before")
        .with_next("valid_to", col("valid_from"))
        .where("address.known")
        .with_position("version_no")
    )
    return versions.frame().selectExpr(
        "user_id",
        "int(version_no) AS version_no",
        *[f"address.{name}" for name in ADDRESS_COLUMNS],
        "valid_from",
        "valid_to",
    )
