"""Spark session helpers and the shared directory for intermediate job results."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from eventlens.files import Location

# These reduce per-batch planning and code generation overhead without affecting results.
TUNING_CONFIGS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_CACHED_PLAN_AQE_CONF = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"

_TEMP_DIRS: ContextVar[list[str]] = ContextVar("transient_folders")


def build_session(app_name: str) -> SparkSession:
    """Return a session for a command-line run. Master and resources come from spark-submit."""
    return (
        SparkSession.builder.appName(app_name).config(map=TUNING_CONFIGS).getOrCreate()
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(rows.sparkSession.conf.get(_SHUFFLE_PARTITIONS_CONF))


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings``. A streaming query started inside the block retains them."""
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


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_state_partition_configs(spark: SparkSession) -> dict[str, str]:
    """Return any config overrides for the state partition count of a new stateful query."""
    # Spark never coalesces state partitions, and its default of 200 is too many for one machine.
    if is_local(spark) and spark.conf.get(_SHUFFLE_PARTITIONS_CONF, None) is None:
        return {_SHUFFLE_PARTITIONS_CONF: str(spark.sparkContext.defaultParallelism)}
    return {}


def get_shared_dir(spark: SparkSession) -> str:
    """Return the folder that all executors can reach, named by ``spark.checkpoint.dir``.

    Only a session that runs on one machine may fall back to a temporary folder, which lasts as long
    as the process.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="eventlens-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the shared directory."""
    path = f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"
    _TEMP_DIRS.get([]).append(path)
    return path


@contextmanager
def transient_scratch(spark: SparkSession) -> Iterator[None]:
    """Track scratch directories created inside the block and delete them on exit."""
    scratch_dirs: list[str] = []
    token = _TEMP_DIRS.set(scratch_dirs)
    try:
        yield
    finally:
        _TEMP_DIRS.reset(token)
        for path in scratch_dirs:
            Location(spark, path).remove()


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so they survive executor loss."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_dir(spark))
    return rows.checkpoint()


def persist_with_aqe(rows: DataFrame) -> DataFrame:
    """Persist ``rows`` while keeping AQE partition coalescing and skew handling enabled."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_CACHED_PLAN_AQE_CONF)
    conf.set(_CACHED_PLAN_AQE_CONF, "true")
    try:
        return rows.persist()
    finally:
        conf.set(_CACHED_PLAN_AQE_CONF, previous_value)
