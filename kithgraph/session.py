"""SparkSession helpers and the recommended configuration for these jobs."""

from collections.abc import Mapping
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

# These settings do not affect results; the jobs run on any session.
RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording the Python call site of every expression slows down iterative jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative jobs generate more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_parent_sessions: WeakKeyDictionary[SparkSession, SparkSession] = WeakKeyDictionary()


def build_session(
    name: str = "kithgraph", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master and cluster size come from `spark-submit`."""
    settings = {**RECOMMENDED_CONF, **(conf or {})}
    return SparkSession.builder.appName(name).config(map=settings).getOrCreate()


def clone_session(spark: SparkSession, conf: Mapping[str, object]) -> SparkSession:
    """Create a session with the configuration of `spark`, overridden by `conf`."""
    cloned = spark.newSession()
    # The caller's session may also set Spark core configs, such as its own scratch folder.
    cloned.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    for key, value in {
        **dict(spark.conf.getAll.items() - cloned.conf.getAll.items()),
        **conf,
    }.items():
        cloned.conf.set(key, str(value))
    return cloned


def create_child_session(
    parent: SparkSession, conf: Mapping[str, object]
) -> SparkSession:
    """Clone `parent` into a child session whose scratch tables are read by the root session."""
    child = clone_session(parent, conf)
    _parent_sessions[child] = get_parent_session(parent)
    return child


def bind_to_session(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Return `df` bound to another session. DataFrames derived from the result also run there."""
    view_name = f"kithgraph_{uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        df.sparkSession.catalog.dropGlobalTempView(view_name)


def bind_to_child_session(df: DataFrame, conf: Mapping[str, object]) -> DataFrame:
    """Return `df` bound to a new child session, so `conf` never affects the caller's session."""
    return bind_to_session(df, create_child_session(df.sparkSession, conf))


def get_parent_session(spark: SparkSession) -> SparkSession:
    """Return the root parent of a child session, or `spark` itself if it is not a child."""
    return _parent_sessions.get(spark, spark)
