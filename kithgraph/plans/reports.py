"""Jobs that generate the five text reports, individually or as one resumable run."""

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, translate

from kithgraph.functions.dates import AgeRule, parse_birth_date
from kithgraph.operators import oldest, reports
from kithgraph.operators.mutual import OneSidedPolicy
from kithgraph.operators.pairs import ENTRY_KEYS, PAIR_KEYS, PairOrder, Pairs
from kithgraph.operators.profiles import get_max_age_per_user
from kithgraph.operators.upkeep import StoredEntries, StoredProfiles
from kithgraph.plans.defaults import (
    POST_CHANGES_DATE,
    SNAPSHOT_DATE,
    TOP_COUNT,
    USER_A,
    USER_B,
    DEFAULT_PAIRS,
)
from kithgraph.plans.sizing import with_input_sized_session
from kithgraph.plans.upkeep import merge_friend_changes, merge_profile_changes
from kithgraph.sources.dataset import DataLocation, Dataset
from kithgraph.sources.lines import read_numbered_texts
from kithgraph.sources.profiles import DETAIL_FIELD_INDEXES
from kithgraph.storage.folders import Folder
from kithgraph.storage.outputs import (
    ResumableRun,
    is_finished,
    resolve_output_folder,
    write_report,
    write_table,
)
from kithgraph.storage.scratch import materialize

_TOP_USER_ORDER = ["user_id", "line"]


def mutual_friends_all(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    *,
    pair_order: PairOrder = PairOrder.NUMERIC,
    one_sided: OneSidedPolicy = OneSidedPolicy.INTERSECT,
) -> DataFrame:
    """Report the mutual friends of every friend pair that has at least one, sorted by pair.

    Two users are friends if at least one lists the other.
    Columns: user_a, user_b, mutual_friends, line.
    """
    rows = reports.mutual_friends_all(
        Dataset(spark, data).listings(), pair_order, one_sided
    )
    return _materialize_and_write_report(rows, reports.report_pairs, output, PAIR_KEYS)


def mutual_friends_for_pairs(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    *,
    pairs: Pairs = DEFAULT_PAIRS,
    pair_order: PairOrder = PairOrder.NUMERIC,
    one_sided: OneSidedPolicy = OneSidedPolicy.INTERSECT,
) -> DataFrame:
    """Report the mutual friends of the given friend pairs, including pairs with none.

    Pairs whose users are not friends are omitted.
    Columns: user_a, user_b, mutual_friends, line.
    """
    listings = Dataset(spark, data).listings()
    rows = reports.mutual_friends_for_pairs(listings, pairs, pair_order, one_sided)
    return _materialize_and_write_report(rows, reports.report_pairs, output, PAIR_KEYS)


def mutual_friends_of(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    *,
    user_a: int = USER_A,
    user_b: int = USER_B,
) -> DataFrame:
    """Report the mutual friends of any two users, friends or not, on one line.

    Columns: user_a, user_b, mutual_friends, line.
    """
    rows = reports.mutual_friends_of(Dataset(spark, data).listings(), user_a, user_b)
    return _materialize_and_write_report(rows, reports.report_two_users, output)


def mutual_friend_details(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    *,
    user_a: int = USER_A,
    user_b: int = USER_B,
) -> DataFrame:
    """Report the name and birth date of each mutual friend of two users, on one line.

    Columns: user_a, user_b, entry_count, line.
    """
    dataset = Dataset(spark, data)
    details = reports.mutual_friend_details(
        dataset.listings(), dataset.profiles(), user_a, user_b
    )
    return _materialize_and_write_report(details, reports.report_details, output)


def top_users_by_oldest_friend(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    *,
    as_of: date = SNAPSHOT_DATE,
    count: int = TOP_COUNT,
    age_rule: AgeRule = AgeRule.CALENDAR,
) -> DataFrame:
    """Report the top users by maximum friend age, with their own addresses, sorted by user id.

    Columns: user_id, street, city, state, max_friend_age, line.
    """
    dataset = Dataset(spark, data)
    top_users = oldest.get_top_users_as_of(
        dataset.listings_by_line(), dataset.profiles(), as_of, count, age_rule
    )
    return _materialize_and_write_report(
        top_users, reports.report_top_users, output, _TOP_USER_ORDER
    )


def staged_top_users(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    *,
    as_of: date = SNAPSHOT_DATE,
    count: int = TOP_COUNT,
    age_rule: AgeRule = AgeRule.CALENDAR,
    saved_ages: str | None = None,
) -> DataFrame:
    """Find the top users by maximum friend age in two steps, so an interrupted run can resume.

    The first step writes each user's maximum friend age to the `oldest_friend_age` table. The
    second reads only that table and the profiles, and writes `top_users` sorted by user id.
    To run only the second step, pass the table path from an earlier run as `saved_ages`.
    Columns: user_id, street, city, state, max_friend_age, staged_users.
    """
    dataset = Dataset(spark, data)
    parameters = {
        "source": saved_ages or dataset.source("adjacency_lines"),
        "profiles": dataset.source("profile_lines"),
        "as_of": as_of,
        "count": count,
        "age_rule": age_rule,
    }
    run = ResumableRun(resolve_output_folder(spark, output), parameters)

    def write_max_friend_ages(path: str) -> None:
        ages = get_max_age_per_user(dataset.profiles(), as_of, age_rule)
        write_table(oldest.oldest_friend_age(dataset.listings_by_line(), ages), path)

    staging_path = saved_ages or run.step("oldest_friend_age", write_max_friend_ages)
    if not is_finished(Folder(spark, staging_path)):
        raise FileNotFoundError(
            f"{staging_path} is not a finished table of oldest friend ages"
        )

    def write_top_users(path: str) -> None:
        staged_ages = spark.read.parquet(staging_path)
        top_users = oldest.top_users(staged_ages, dataset.profiles(), count)
        staged_user_count = lit(staged_ages.count()).cast("bigint")
        write_table(
            top_users.withColumn("staged_users", staged_user_count).orderBy("user_id"),
            path,
        )

    return spark.read.parquet(run.step("top_users", write_top_users))


def run_all_reports(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    *,
    pairs: Pairs = DEFAULT_PAIRS,
    user_a: int = USER_A,
    user_b: int = USER_B,
    as_of: date = SNAPSHOT_DATE,
    count: int = TOP_COUNT,
    pair_order: PairOrder = PairOrder.NUMERIC,
    one_sided: OneSidedPolicy = OneSidedPolicy.INTERSECT,
    age_rule: AgeRule = AgeRule.CALENDAR,
) -> DataFrame:
    """Load both input files once and write all five reports, each to a folder named after it.

    Rerunning with the same `output` skips completed steps and reuses the tables staged by the
    first run, so all reports reflect the same input snapshot.
    Columns: report, line_number, line, as read back from the written reports.
    """
    dataset = Dataset(spark, data)
    config = _ReportConfig(
        pairs, user_a, user_b, as_of, count, pair_order, one_sided, age_rule
    )
    files = [dataset.source("adjacency_lines"), dataset.source("profile_lines")]
    run = ResumableRun(
        resolve_output_folder(spark, output), {"files": files, **asdict(config)}
    )

    def stage_table(name: str, rows: Callable[[], DataFrame]) -> DataFrame:
        return spark.read.parquet(
            run.step(name, lambda path: write_table(rows(), path))
        )

    entries = stage_table("loaded_entries", dataset.entries)
    return config.write(run, entries, stage_table("loaded_profiles", dataset.profiles))


@with_input_sized_session(
    "adjacency_lines", "profile_lines", "friend_changes", "profile_changes"
)
def reports_after_changes(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    *,
    merge: bool = True,
    pairs: Pairs = DEFAULT_PAIRS,
    user_a: int = USER_A,
    user_b: int = USER_B,
    as_of: date = POST_CHANGES_DATE,
    count: int = TOP_COUNT,
) -> DataFrame:
    """Merge the change logs into the stored friend lists and profiles, then write all five reports.

    The first run loads both input files into `output`, and every run merges the given change logs.
    If `merge` is false, only the stored tables are read. Reports go to a folder under `reports`
    named after the `as_of` date and the table revisions. Line breaks in profiles become spaces.
    Columns: report, line_number, line, as read back from the written reports.
    """
    folder = resolve_output_folder(spark, output)
    if merge:
        merge_friend_changes(spark, data, (folder / "lists").path)
        merge_profile_changes(spark, data, (folder / "people").path)
    entry_store = StoredEntries(folder / "lists" / "entries")
    profile_store = StoredProfiles(folder / "people" / "profiles")
    if not (entry_store.table.exists() and profile_store.table.exists()):
        raise FileNotFoundError(f"{folder.path} holds no stored lists and profiles yet")

    single_line_cols = {
        name: translate(name, "\r\n", "  ") for name in DETAIL_FIELD_INDEXES
    }
    # There is one profile per user, so source line order is irrelevant and user_id can be line_no.
    derived_cols = {
        "birth_date": parse_birth_date(col("dob_raw")),
        "line_no": col("user_id"),
    }
    profiles = (
        profile_store.read().withColumns(derived_cols).withColumns(single_line_cols)
    )
    config = _ReportConfig(pairs, user_a, user_b, as_of, count)
    run_name = f"{as_of}-revisions-{entry_store.table.last_revision()}-{profile_store.table.last_revision()}"
    run = ResumableRun(folder / "reports" / run_name, asdict(config))
    return config.write(
        run, materialize(entry_store.read().select(ENTRY_KEYS)), materialize(profiles)
    )


@dataclass(frozen=True)
class _ReportConfig:
    """Parameters for one run of the five reports."""

    pairs: Pairs
    user_a: int
    user_b: int
    as_of: date
    count: int
    pair_order: PairOrder = PairOrder.NUMERIC
    one_sided: OneSidedPolicy = OneSidedPolicy.INTERSECT
    age_rule: AgeRule = AgeRule.CALENDAR

    def write(
        self, run: ResumableRun, entries: DataFrame, profiles: DataFrame
    ) -> DataFrame:
        """Write each pending report as a step of the run, and read all five back."""
        user_ids = (self.user_a, self.user_b)
        pair_options = (self.pair_order, self.one_sided)

        def write_all_pairs(path: str) -> None:
            _materialize_and_write_report(
                reports.mutual_friends_all(entries, *pair_options),
                reports.report_pairs,
                path,
                PAIR_KEYS,
            )

        def write_selected_pairs(path: str) -> None:
            rows = reports.mutual_friends_for_pairs(entries, self.pairs, *pair_options)
            _materialize_and_write_report(rows, reports.report_pairs, path, PAIR_KEYS)

        def write_two_users(path: str) -> None:
            _materialize_and_write_report(
                reports.mutual_friends_of(entries, *user_ids),
                reports.report_two_users,
                path,
            )

        def write_details(path: str) -> None:
            rows = reports.mutual_friend_details(entries, profiles, *user_ids)
            _materialize_and_write_report(rows, reports.report_details, path)

        def write_top_users(path: str) -> None:
            rows = oldest.get_top_users_as_of(
                entries, profiles, self.as_of, self.count, self.age_rule
            )
            _materialize_and_write_report(
                rows, reports.report_top_users, path, _TOP_USER_ORDER
            )

        writers = {
            "mutual_friends_all": write_all_pairs,
            "mutual_friends_for_pairs": write_selected_pairs,
            "mutual_friends_of": write_two_users,
            "mutual_friend_details": write_details,
            "top_users_by_oldest_friend": write_top_users,
        }
        report_paths = {
            name: run.step(name, writer) for name, writer in writers.items()
        }
        lines = read_numbered_texts(entries.sparkSession, report_paths)
        return lines.toDF("report", "line_number", "line")


def _materialize_and_write_report(
    rows: DataFrame,
    format_lines: Callable[[DataFrame], DataFrame],
    output: str | None,
    order: Sequence[str] = (),
) -> DataFrame:
    """Materialize the rows, write them as a text report, and return them with a `line` column."""
    report = format_lines(materialize(rows))
    write_report(report, resolve_output_folder(rows.sparkSession, output).path, order)
    return report
