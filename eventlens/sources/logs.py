"""The shop's event logs and their declared schemas.

``seq`` is a row's sequence number in its log: unique, non-null and increasing in arrival order.
``epoch_s`` and ``epoch_ms`` are event times. Any other value may be null, and events may be
duplicated or arrive late.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from eventlens.files import Location


def stream_files(
    spark: SparkSession,
    reader: DataStreamReader,
    path: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the files in a directory, oldest first, or replay a single file."""
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if Location(spark, path).is_file():
        # The file source only accepts directories and globs, so match a single file with a glob.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    return reader.load(path)


@dataclass(frozen=True)
class Log:
    """The name and schema of a log stored as Parquet."""

    name: str
    schema: str

    @property
    def types(self) -> dict[str, str]:
        """The data type of each column, in schema order."""
        return dict(column.split() for column in self.schema.split(","))

    def path_in(self, data_dir: str) -> str:
        """Return this log's path under ``data_dir``, the directory containing all logs."""
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the file or directory at ``path`` as a batch DataFrame."""
        return spark.read.schema(self.schema).parquet(path)

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Load this log from ``data_dir``, the directory containing all logs."""
        return self.read(spark, self.path_in(data_dir))

    def stream(
        self, spark: SparkSession, path: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the file or directory at ``path`` as a streaming DataFrame."""
        reader = spark.readStream.format("parquet").schema(self.schema)
        return stream_files(spark, reader, path, files_per_batch)

    def tagged(self, df: DataFrame) -> DataFrame:
        """Tag rows with this log's name so they can share a stream with other logs."""
        return df.withColumn("log", F.lit(self.name))

    def among(self, tagged_df: DataFrame) -> DataFrame:
        """Select this log's rows and columns from a union of tagged logs."""
        columns = [name for name in self.types if name in tagged_df.columns]
        return tagged_df.filter(F.col("log") == self.name).select(*columns)


BEHAVIOR = Log(
    "behavior_events",
    "seq bigint, user_id bigint, item_id bigint, category_id int, behavior string, epoch_s bigint",
)
ACCESS = Log(
    "access_events",
    "seq bigint, ip string, user_id string, epoch_s bigint, http_method string, url string",
)
MARKETING = Log(
    "marketing_events",
    "user_id bigint, behavior string, channel string, epoch_ms bigint",
)
AD_CLICKS = Log(
    "ad_clicks",
    "seq bigint, user_id bigint, ad_id bigint, province string, city string, epoch_s bigint",
)
LOGINS = Log(
    "login_events",
    "seq bigint, user_id bigint, ip string, login_state string, epoch_s bigint",
)
ORDERS = Log(
    "order_events",
    "seq bigint, order_id bigint, event_type string, tx_id string, epoch_s bigint",
)
RECEIPTS = Log(
    "receipt_events",
    "seq bigint, tx_id string, pay_channel string, epoch_s bigint",
)
BEHAVIOR_TOPIC = Log(
    "behavior_topic",
    "msg_offset bigint, shard bigint, line string, appended_ms bigint",
)
LOG_LINES = Log(
    "log_lines",
    "seq bigint, feed string, line string",
)
