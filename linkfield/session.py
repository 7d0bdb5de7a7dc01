"""SparkSession setup and the configuration options that the library reads from a session."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join to sort-merge join when runtime statistics show small partitions.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # One megabyte holds 100,000 edges, so partitions much smaller than the default still justify a task.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Checkpoints are written with this serializer.
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    # Recording a Python call site for each column expression slows iterative jobs down.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


@dataclass(frozen=True)
class ConfigLimit:
    """A size limit that can be overridden through the Spark configuration."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum number of fixed-width rows to broadcast; larger tables use a shuffle join.
MAX_BROADCAST_ROWS = ConfigLimit("spark.linkfield.broadcastRows", 1_000_000)
# Keys with more rows than this are treated as hot keys and split across multiple tasks.
HOT_KEY_THRESHOLD = ConfigLimit("spark.linkfield.hotKeyRows", 50_000)
# Maximum number of narrow rows that a single task should hold in memory.
MAX_PARTITION_ROWS = ConfigLimit("spark.linkfield.partitionRows", 4_000_000)
# Maximum number of values collected to the driver at once, such as cluster center coordinates.
MAX_COLLECTED_VALUES = ConfigLimit("spark.linkfield.collectedValues", 2_000_000)
# Maximum input bytes per streaming micro-batch. A larger file gets its own batch.
MAX_BATCH_BYTES = ConfigLimit("spark.linkfield.batchBytes", 8 << 30)


def build_session(
    app_name: str, settings: Mapping[str, object] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The library also works with any other session."""
    options = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, object]) -> SparkSession:
    """Clone the session and apply ``settings`` without affecting queries in other sessions."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    # With artifact isolation, each session would start its own Python workers and compile its own code.
    shared_worker_conf = {"spark.sql.artifact.isolation.enabled": False}
    for key, value in (spark.conf.getAll | shared_worker_conf | dict(settings)).items():
        if inherited_conf.get(key) != value:
            try:
                session.conf.set(key, value)
            except AnalysisException as error:
                # A second getOrCreate records application-level settings, which no session can modify.
                if key in settings or error.getCondition() != "CANNOT_MODIFY_CONFIG":
                    raise
    return session


def bind_to_session(session: SparkSession, df: DataFrame) -> DataFrame:
    """Bind the DataFrame's logical plan to another session in the same application."""
    dataset_class = getattr(session._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(
        dataset_class.ofRows(session._jsparkSession, df._jdf.logicalPlan()), session
    )


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Apply settings to the session for the duration of a ``with`` block."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
