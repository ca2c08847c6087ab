import os
from collections.abc import Iterator

import pytest
from hypothesis import HealthCheck, Phase, settings
from pyspark.sql import SparkSession

from eventlens.operators.skew import MIN_PART_ROWS
from eventlens.session import TUNING_CONFIGS, configured
from eventlens.sinks.store import Store
from tests.support import write_logs
from tests.tangled import tangled_logs

# Every example runs Spark jobs, so limit the number of examples and skip shrinking.
settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")

# Tests run many different plans on few rows, so the JVM's optimising JIT isn't worth its overhead.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m -XX:+UseSerialGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """A Spark session in an unusual time zone, to catch results that depend on the time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=TUNING_CONFIGS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def small_parts(spark) -> Iterator[None]:
    """Lower the skew threshold so that even small test logs trigger hot-key splitting."""
    spark.conf.set(MIN_PART_ROWS, "1")
    yield
    spark.conf.unset(MIN_PART_ROWS)


@pytest.fixture
def two_partitions(spark) -> Iterator[None]:
    """Use two shuffle partitions, since each partition's state store is slow to open."""
    with configured(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "output"))


@pytest.fixture(scope="session")
def shop_dir() -> str:
    """Directory containing one week of logs from a small shop."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def tangled_dir(tmp_path_factory) -> str:
    return write_logs(tmp_path_factory.mktemp("tangled"), tangled_logs())
