"""SparkSession creation and the configuration that the jobs depend on."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# The JVM does not JIT-compile methods larger than this many bytes. Spark splits generated code
# that would exceed the limit, which makes forest scoring about eight times faster.
JIT_METHOD_BYTES = 8000


def build_session(
    app_name: str = "cabstand",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Return a configured session. If ``master`` is omitted, spark-submit determines it."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(map=dict(settings or {}))
    )
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Configure a session for trip data, whose timestamps are all UTC. Called by every source."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    apply_default_settings(
        spark, {"spark.sql.codegen.hugeMethodLimit": str(JIT_METHOD_BYTES)}
    )
    return spark


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    applied_keys = apply_default_settings(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def is_local(spark: SparkSession) -> bool:
    """Return whether the whole application runs on this machine."""
    return spark.sparkContext.master.startswith("local")


def is_single_process(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def executor_heap_bytes(spark: SparkSession) -> int:
    """Return the total heap size of the current executors, assuming at least one executor."""
    if is_single_process(spark):
        return spark._jvm.java.lang.Runtime.getRuntime().maxMemory()
    sc = spark.sparkContext._jsc.sc()
    # Exclude the driver, which is also listed.
    num_executors = sc.getExecutorMemoryStatus().size() - 1
    executor_memory_mb = sc.getConf().getSizeAsMb("spark.executor.memory", "1g")
    return max(num_executors, 1) * executor_memory_mb * 2**20


def running_query_id(spark: SparkSession) -> str | None:
    """Return this thread's streaming query ID, if any. The ID is stable across restarts."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId")


def get_settings_by_prefix(spark: SparkSession, prefix: str) -> dict[str, str]:
    """Return the session settings whose keys start with ``prefix``, with the prefix removed."""
    settings = spark.conf.getAll.items()
    return {
        key.removeprefix(prefix): value
        for key, value in settings
        if key.startswith(prefix)
    }


def apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    """Apply any ``settings`` that are not already set on the session and return their keys."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    return missing_keys
