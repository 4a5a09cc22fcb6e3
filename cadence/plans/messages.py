"""Taxi ride messages of the connectivity check: encode, publish, decode.

Rides become keyed JSON messages (key ``{"vendorId": V}``, an eight-field
value stamped with the send time), are published to a topic, and are read
back as a stream decoded with the ride schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.schemas import RIDE_MESSAGE, RIDE_TOPIC
from cadence.session import path_exists
from cadence.sources.topics import TopicSource

# Text form of times inside the JSON value: date, time and six fractional digits.
SENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def encode_rides(trips: DataFrame, sent_at: Column | None = None) -> DataFrame:
    """One message per ride: ``key`` and ``value`` as UTF-8 JSON text.

    ``sent_at`` stamps ``pickup_datetime``; it defaults to the current
    time, as a producer would send it.  NULL fields are left out of the
    value.
    """
    stamp = F.current_timestamp() if sent_at is None else sent_at
    key = F.concat(F.lit('{"vendorId": '), F.coalesce(F.col("VendorID").cast("string"), F.lit("null")), F.lit("}"))
    value = F.to_json(
        F.struct(
            F.col("VendorID").alias("vendorId"),
            "passenger_count",
            "trip_distance",
            F.col("PULocationID").alias("pickup_location"),
            F.col("DOLocationID").alias("dropoff_location"),
            "payment_type",
            "total_amount",
            stamp.alias("pickup_datetime"),
        ),
        {"timestampFormat": SENT_TIME_FORMAT},
    )
    return trips.select(key.alias("key"), value.alias("value"))


def publish(messages: DataFrame, source: TopicSource, topic: str = RIDE_TOPIC) -> None:
    """Write messages to a topic: Kafka, or Parquet files with Kafka's columns.

    In files, offsets go on after the topic's last one, so they stay unique;
    publish to one topic from one job at a time.
    """
    rows = messages.select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
    )
    if source.bootstrap_servers:
        (
            rows.write.format("kafka")
            .option("kafka.bootstrap.servers", source.bootstrap_servers)
            .option("topic", topic)
            .options(**source.options)
            .save()
        )
        return
    spark, first = messages.sparkSession, 0
    if path_exists(spark, source.path):
        last = spark.read.parquet(source.path).where(F.col("topic") == topic).agg(F.max("offset")).first()[0]
        first = 0 if last is None else last + 1
    files = rows.select(
        "key", "value", "topic",
        F.lit(0).alias("partition"),
        (F.monotonically_increasing_id() + first).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    files.write.mode("append").parquet(source.path)


def decode_rides(records: DataFrame) -> DataFrame:
    """Ride messages decoded with the ride schema; bad JSON gives all NULLs."""
    parsed = F.from_json(F.col("value").cast("string"), RIDE_MESSAGE)
    return records.select(parsed.alias("_r")).select("_r.*")
