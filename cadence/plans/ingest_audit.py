"""Audit of topic partitions for faults that the ingest tolerates silently."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions.json import is_json_object


def ingest_audit(records: DataFrame) -> DataFrame:
    """Lost offsets, undecodable values, redelivered messages and the longest
    delay of every topic and partition.

    A value is decodable if it is a JSON object.  Values are told apart by
    their SHA-256, so message bodies are not shuffled.
    """
    text = F.col("value").cast("string")
    parsed = F.from_json(text, "ts long, corrupt string", {"columnNameOfCorruptRecord": "corrupt"})
    messages = records.select("topic", "partition", "offset", "timestamp", "value", parsed.alias("m"), F.coalesce(is_json_object(text), F.lit(False)).alias("decodable"))
    messages = messages.select(
        "topic", "partition", "offset",
        F.when(F.col("decodable"), F.sha2("value", 256)).alias("digest"),
        F.when(F.col("decodable"), F.try_subtract(F.unix_millis("timestamp"), F.col("m.ts"))).alias("delay"),
    )
    partition = ("topic", "partition")
    placed = messages.groupBy(*partition, "digest", "offset").agg(F.count("*").alias("n"), F.max("delay").alias("delay"))
    # Of each distinct value, only the rows at its smallest offset are first deliveries.
    values = placed.where("digest IS NOT NULL").groupBy(*partition, "digest").agg(
        (F.sum("n") - F.min_by("n", "offset")).alias("redelivered")
    )
    repeats = values.groupBy(*partition).agg(F.sum("redelivered").alias("redelivered"))
    offsets = placed.groupBy(*partition, "offset").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("digest").isNull(), F.col("n")).otherwise(0)).alias("bad"),
        F.max("delay").alias("delay"),
    )
    totals = offsets.groupBy(*partition).agg(
        F.sum("n").alias("messages"), F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        (F.max("offset") - F.min("offset") + 1 - F.count("offset")).alias("missing_offsets"),
        F.sum("bad").alias("undecodable"), F.max("delay").alias("longest_delay_ms"),
    )
    return totals.join(repeats, list(partition), "left").select(
        *partition, "messages", "first_offset", "last_offset", "missing_offsets", "undecodable",
        F.coalesce("redelivered", F.lit(0)).alias("redelivered"), "longest_delay_ms",
    )
