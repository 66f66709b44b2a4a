"""SparkSession helpers and the library's default Spark configuration."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

SETTINGS = {
    # Integer results are exact because overflow raises instead of wrapping around.
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Iterative operators checkpoint often, so let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Metrics observed during a write arrive as listener events, which must not be dropped.
    "spark.scheduler.listenerbus.eventqueue.shared.capacity": "200000",
    # Streaming queries keep state for every row they have seen, which soon outgrows the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Sweeps, streams and loops repeat their query plans, so cache and share the generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # Every sort and aggregate zeroes a memory page before its first row, so keep pages small.
    # This page size allows up to 32 GB per task.
    "spark.buffer.pageSize": "4m",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Query plans are rendered as text after every stage, even if they are never displayed.
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_derived_sessions = WeakKeyDictionary()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName("cellweave").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_derived_session(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Return a session that overrides SQL settings of ``spark`` and shares its executors and caches.

    Generated code is cached per session, so the same session is reused for identical settings.
    """
    target_conf = {**spark.conf.getAll, **settings}
    session_cache = _derived_sessions.setdefault(spark, {})
    key = frozenset(target_conf.items())
    if key not in session_cache:
        session = spark.newSession()
        for name, value in target_conf.items() - session.conf.getAll.items():
            # The parent session may have settings from its builder that ``conf.set`` would reject.
            session._jconf.setConfString(name, value)
        session_cache[key] = session
    return session_cache[key]


def bind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind ``df`` to ``spark`` so that it is planned with that session's settings."""
    dataset_class = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(
        dataset_class.ofRows(spark._jsparkSession, df._jdf.logicalPlan()), spark
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
