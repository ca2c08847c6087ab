"""Read and write Kafka text messages. Requires the ``spark-sql-kafka-0-10`` package at runtime."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEME = "kafka://"
MESSAGES_PER_BATCH = 50_000_000


@dataclass(frozen=True)
class Topic:
    """A Kafka topic and its bootstrap servers, as a comma-separated ``host:port`` list."""

    servers: str
    name: str

    @classmethod
    def from_address(cls, address: str) -> "Topic":
        """Parse an address of the form ``kafka://host:port/topic``."""
        servers, _, name = address.removeprefix(SCHEME).partition("/")
        if not (address.startswith(SCHEME) and servers and name):
            raise ValueError(f"expected {SCHEME}host:port/topic, got {address!r}")
        return cls(servers, name)

    def read_options(self, messages_per_batch: int) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": str(messages_per_batch),
        }

    @property
    def write_options(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, "topic": self.name}

    def stream(
        self, spark: SparkSession, messages_per_batch: int = MESSAGES_PER_BATCH
    ) -> DataFrame:
        """Stream from the earliest offset, splitting any backlog into bounded micro-batches."""
        options = self.read_options(messages_per_batch)
        return decode(spark.readStream.format("kafka").options(**options).load())

    def publish(self, messages: DataFrame) -> None:
        """Publish the ``line`` of each row with at-least-once delivery."""
        encode(messages).write.format("kafka").options(**self.write_options).save()


def decode(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the ``behavior_topic`` log schema."""
    return records.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").cast("bigint").alias("shard"),
        F.col("value").cast("string").alias("line"),
        F.unix_millis("timestamp").alias("appended_ms"),
    )


def encode(messages: DataFrame) -> DataFrame:
    """Convert lines to Kafka records without a key, so they spread across all partitions."""
    return messages.select(F.col("line").cast("binary").alias("value"))
