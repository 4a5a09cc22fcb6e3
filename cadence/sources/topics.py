"""Topic sources: a Kafka cluster, or files that carry Kafka's record columns.

Both give DataFrames with the Kafka source schema (``key, value, topic,
partition, offset, timestamp, timestampType``), batch or streaming, so the
decoders never know which one they read.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.schemas import TOPIC_RECORD


# Streams of files otherwise skip files a week older than the newest one.
ANY_AGE = "36500d"


@dataclass(frozen=True)
class TopicSource:
    """Where topic records come from.

    Give ``bootstrap_servers`` for Kafka, or ``path`` (a folder) and an
    optional ``glob`` of file names for Parquet files with Kafka's columns.
    ``options`` pass through to the reader (for example
    ``maxOffsetsPerTrigger`` or ``maxFilesPerTrigger``).
    """

    bootstrap_servers: str | None = None
    path: str | None = None
    glob: str | None = None
    options: dict[str, str] = field(default_factory=dict)

    def __post_init__(self):
        if (self.bootstrap_servers is None) == (self.path is None):
            raise ValueError("give exactly one of bootstrap_servers and path")


def read_topic(spark: SparkSession, source: TopicSource, topics: Sequence[str]) -> DataFrame:
    """Bounded read of the topics, from the earliest to the latest offset."""
    if source.bootstrap_servers:
        reader = (
            spark.read.format("kafka")
            .option("kafka.bootstrap.servers", source.bootstrap_servers)
            .option("subscribe", ",".join(topics))
            .option("startingOffsets", "earliest")
            .option("endingOffsets", "latest")
            .options(**source.options)
        )
        return reader.load()
    reader = spark.read.schema(TOPIC_RECORD).options(**source.options)
    if source.glob:
        reader = reader.option("pathGlobFilter", source.glob)
    return reader.parquet(source.path).where(F.col("topic").isin(*topics))


def read_topic_stream(
    spark: SparkSession,
    source: TopicSource,
    topics: Sequence[str],
    starting_offsets: str = "earliest",
) -> DataFrame:
    """Streaming read of the topics.  Lost Kafka offsets do not fail the query."""
    if source.bootstrap_servers:
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", source.bootstrap_servers)
            .option("subscribe", ",".join(topics))
            .option("startingOffsets", starting_offsets)
            .option("failOnDataLoss", "false")
            .options(**source.options)
        )
        return reader.load()
    reader = spark.readStream.schema(TOPIC_RECORD).option("maxFileAge", ANY_AGE).options(**source.options)
    if source.glob:
        reader = reader.option("pathGlobFilter", source.glob)
    return reader.parquet(source.path).where(F.col("topic").isin(*topics))


def topic_scan(records: DataFrame, topic: str) -> DataFrame:
    """Where each record of one topic sits: topic, partition and offset."""
    return records.where(F.col("topic") == topic).select("topic", "partition", "offset")
