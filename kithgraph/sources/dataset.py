"""Schemas and shared readers for the six job inputs."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from kithgraph.operators.lists import explode_friend_sets
from kithgraph.operators.network import FriendLists, Network
from kithgraph.operators.pairs import (
    ENTRY_KEYS,
    PAIR_KEYS,
    symmetrize_pairs,
    get_distinct_pairs,
)
from kithgraph.operators.profiles import current_profiles
from kithgraph.sources.friend_lists import parse_adjacency_entries
from kithgraph.sources.lines import LINES_SCHEMA, read_lines, read_numbered_lines
from kithgraph.sources.profiles import parse_profiles, read_profiles

SCHEMAS = {
    "adjacency_lines": LINES_SCHEMA,
    "profile_lines": LINES_SCHEMA,
    "friend_links": "user_id bigint, friend_id bigint, linked_at timestamp",
    "pair_requests": (
        "request_id bigint, user_a bigint, user_b bigint, asked_at timestamp, received_at timestamp"
    ),
    "friend_changes": (
        "change_id bigint, user_id bigint, friend_id bigint, change_type string, "
        "changed_at timestamp, received_at timestamp"
    ),
    "profile_changes": (
        "change_id bigint, user_id bigint, change_type string, name string, street string, "
        "city string, state string, dob_raw string, changed_at timestamp, received_at timestamp"
    ),
}

# The typed table a loader writes for each text input. If its path is given, it is read instead.
LOADED_TABLE_NAMES = {"adjacency_lines": "friend_sets", "profile_lines": "profiles"}

# A folder containing `<input>.parquet` for each input, or a mapping of input name to path.
DataLocation = str | Mapping[str, str]


def get_input_paths(folder: str) -> dict[str, str]:
    """Map each input name to its Parquet path under `folder`."""
    return {name: f"{str(folder).rstrip('/')}/{name}.parquet" for name in SCHEMAS}


@dataclass(frozen=True)
class Dataset:
    """Reads inputs by name. Only the inputs that a job requests are accessed."""

    spark: SparkSession
    data: DataLocation

    def path(self, name: str) -> str:
        paths = (
            self.data if isinstance(self.data, Mapping) else get_input_paths(self.data)
        )
        if name not in paths:
            raise ValueError(f"this job needs a path for {name}")
        return str(paths[name])

    def source(self, name: str) -> str:
        """Return the path of a text input's typed table if provided, otherwise its raw path."""
        return self.path(LOADED_TABLE_NAMES[name] if self._is_loaded(name) else name)

    def table(self, name: str) -> DataFrame:
        """Read a Parquet input with its declared schema and no transformations."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def lines(self, name: str) -> DataFrame:
        return read_lines(self.spark, self.path(name))

    def numbered_lines(self, name: str, only: Column | None = None) -> DataFrame:
        return read_numbered_lines(self.spark, self.path(name), only)

    def listings(self) -> DataFrame:
        """Return friend-list entries without deduplicating, for jobs that tolerate duplicates."""
        if self._is_loaded("adjacency_lines"):
            return explode_friend_sets(
                self.spark.read.parquet(self.source("adjacency_lines"))
            )
        return parse_adjacency_entries(self.lines("adjacency_lines"))

    def listings_by_line(self) -> DataFrame:
        """Return `listings`, plus `line_no` for raw input so joins can salt duplicate entries."""
        if self._is_loaded("adjacency_lines"):
            return self.listings()
        return parse_adjacency_entries(self.lines("adjacency_lines"), "line_no")

    def entries(self) -> DataFrame:
        """Return the distinct entries of the friend-list file."""
        return (
            self.listings()
            if self._is_loaded("adjacency_lines")
            else self.listings().distinct()
        )

    def friend_lists(self) -> FriendLists:
        """Materialize the distinct entries, for jobs that read them multiple times."""
        return FriendLists.store(self.entries())

    def profiles(self) -> DataFrame:
        """Return one row per profile line, for jobs that do not depend on line order."""
        if self._is_loaded("profile_lines"):
            return self.spark.read.parquet(self.source("profile_lines"))
        return parse_profiles(self.lines("profile_lines"))

    def current_profiles(self) -> DataFrame:
        """Return one row per user, taken from their last line in the profile file."""
        if self._is_loaded("profile_lines"):
            return current_profiles(self.profiles())
        return current_profiles(read_profiles(self.spark, self.path("profile_lines")))

    def linked_listings(self) -> DataFrame:
        """Return the edge table as entries in both directions, including duplicates."""
        edges_df = self.table("friend_links").where("user_id != friend_id")
        return symmetrize_pairs(edges_df.select(ENTRY_KEYS).toDF(*PAIR_KEYS))

    def friendships(self) -> DataFrame:
        """Return the distinct user pairs in the edge table."""
        return get_distinct_pairs(self.table("friend_links"), *ENTRY_KEYS)

    def network(self) -> Network:
        """Materialize the edge table's friendships, for jobs that read them multiple times."""
        return Network.store(self.friendships())

    def requested_pairs(self) -> DataFrame:
        """Return the distinct user pairs in `pair_requests`."""
        return get_distinct_pairs(self.table("pair_requests"), *PAIR_KEYS)

    def _is_loaded(self, name: str) -> bool:
        return isinstance(self.data, Mapping) and LOADED_TABLE_NAMES[name] in self.data
