"""Ride messages: encoding, then decoding, returns the rides."""

from __future__ import annotations

import json

from pyspark.sql import functions as F
from cadence.plans.messages import SENT_TIME_FORMAT, decode_rides, encode_rides, publish
from cadence.sources.tables import read_table
from cadence.sources.topics import TopicSource
from tests.compare import assert_same_bag, spark_bag
from tests.conftest import data_dir


def test_round_trip(spark):
    trips = read_table(spark, data_dir("odd"), "taxi_trips")
    messages = encode_rides(trips, F.date_format("tpep_pickup_datetime", SENT_TIME_FORMAT))
    decoded = decode_rides(messages.select(F.col("value").cast("binary").alias("value")))
    want = trips.select(
        F.col("VendorID").cast("string"), "passenger_count", F.col("trip_distance").cast("float"),
        "PULocationID", "DOLocationID", "payment_type", F.col("total_amount").cast("float"),
        F.col("tpep_pickup_datetime").cast("timestamp"),
    )
    assert_same_bag(spark_bag(decoded), spark_bag(want))


def test_offsets_go_on_after_the_last_publish(spark, tmp_path):
    topic = TopicSource(path=str(tmp_path / "topic"))
    rides = encode_rides(read_table(spark, data_dir("odd"), "taxi_trips"))
    for _ in range(2):
        publish(rides, topic)
    published = spark.read.parquet(topic.path)
    assert published.count() == 2 * rides.count() == published.select("partition", "offset").distinct().count()
