"""Lap message transports: a Kafka topic, or a Parquet directory that emulates one.

Topics are append-only. ``publish`` appends rows with a ``body``, the ``ENVELOPE_SCHEMA`` columns and
``place``, their row number within the batch. ``published`` returns all messages so far with their
envelopes, and ``subscribe`` streams ``message_id`` and ``body`` from the beginning. Only one
publisher may run at a time.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stintworks.sources.literals import literal_table
from stintworks.sources.paths import exists
from stintworks.sources.schemas import EXPORT_SCHEMAS, INT, LONG, schema_of

# Message metadata: its sequence number within the session and its source payload element.
ENVELOPE_SCHEMA = schema_of(
    session_key=LONG, sequence_number=LONG, payload_id=LONG, element_index=INT
)

# A Kafka message id packs the offset into the high bits and the partition into this many low bits.
_PARTITION_BITS = 16


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a Parquet file or directory. ``batch_bytes`` limits the micro-batch size."""

    path: str
    batch_bytes: int = 8 * 2**30

    def publish(self, messages: DataFrame) -> None:
        """Append the messages, assigning unique ids that increase in publish order."""
        last_id = (
            self.published(messages.sparkSession).agg(F.max("message_id")).first()[0]
            or 0
        )
        messages.select(
            (F.col("place") + last_id).alias("message_id"),
            F.current_timestamp().alias("sent_at"),
            "body",
            *ENVELOPE_SCHEMA.names,
        ).write.parquet(self.path, mode="append")

    def published(self, spark: SparkSession) -> DataFrame:
        """Read all messages published so far."""
        schema = StructType([*EXPORT_SCHEMAS["lap_messages"], *ENVELOPE_SCHEMA])
        if not exists(spark, self.path):
            return literal_table(spark, [], schema)
        return spark.read.schema(schema).parquet(self.path)

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Stream the existing messages and, for a directory, those in files added later."""
        # The file source rejects a single-file path, but accepts a glob pattern that matches it.
        parent, separator, name = self.path.rstrip("/").rpartition("/")
        return (
            spark.readStream.schema(EXPORT_SCHEMAS["lap_messages"])
            .option("maxBytesPerTrigger", self.batch_bytes)
            .parquet(f"{parent}{separator}{{{name}}}")
            .select("message_id", "body")
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector package on the classpath."""

    servers: str
    name: str
    batch_messages: int = 10_000_000

    def publish(self, messages: DataFrame) -> None:
        """Publish the messages without record keys, sending the envelope fields as headers."""
        to_kafka_records(messages).write.format("kafka").options(
            **{"kafka.bootstrap.servers": self.servers, "topic": self.name}
        ).save()

    def published(self, spark: SparkSession) -> DataFrame:
        """Read all messages that the topic still retains."""
        return from_kafka_records(
            spark.read.format("kafka").options(**self._reading()).load()
        )

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Stream the topic from its earliest offset, or resume from a checkpoint."""
        reader = spark.readStream.format("kafka").options(**self._reading())
        records = reader.option("maxOffsetsPerTrigger", self.batch_messages).load()
        return from_kafka_records(records).select("message_id", "body")

    def _reading(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
        }


Topic = FolderTopic | KafkaTopic


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to the ``value`` and ``headers`` columns that Spark's Kafka sink expects."""
    headers = [
        F.struct(
            F.lit(name).alias("key"),
            F.col(name).cast("string").cast("binary").alias("value"),
        )
        for name in ENVELOPE_SCHEMA.names
    ]
    return messages.sortWithinPartitions("place").select(
        F.col("body").cast("binary").alias("value"), F.array(*headers).alias("headers")
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to messages with their envelope fields."""
    headers = F.map_from_entries("headers")
    return records.select(
        (F.shiftleft("offset", _PARTITION_BITS) + F.col("partition")).alias(
            "message_id"
        ),
        F.col("value").cast("string").alias("body"),
        *(
            headers[f.name].cast("string").try_cast(f.dataType).alias(f.name)
            for f in ENVELOPE_SCHEMA
        ),
    )
