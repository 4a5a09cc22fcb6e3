"""WARC records of web pages, and a Merkle audit that locates where two replicas differ."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from cadence.llm.shared import saved

#: Pages of one archive file; ids next to each other share a file.
PAGES_PER_ARCHIVE = 4096
#: Bytes of the offset ranges on the lowest level, and how many ranges one node of the next joins.
RANGE_BYTES = 64 * 1024
FAN_OUT = 16
LEVELS = 4


def warc_record(url: Column, body: Column) -> Column:
    """A WARC/1.1 resource record as text: headers, an empty line, the body and two line ends."""
    size = F.octet_length(F.coalesce(body, F.lit("")))
    head = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        F.lit("WARC-Type: resource"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace(F.coalesce(url, F.lit("")), r"[\r\n]", "")),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.sha2(F.coalesce(body, F.lit("")), 256)),
        F.lit("Content-Type: text/html"),
        F.concat(F.lit("Content-Length: "), size.cast("string")),
    )
    return F.concat(head, F.lit("\r\n\r\n"), F.coalesce(body, F.lit("")), F.lit("\r\n\r\n"))


def write_archive(pages: DataFrame) -> DataFrame:
    """Lay pages out as archive files: `archive`, `offset`, `length`, `page_id` and `record`.

    Takes `page_id`, `url` and `html`. A file holds the pages of PAGES_PER_ARCHIVE neighbouring ids
    in ascending order, and its bytes are its records one after the other. A null url or body is
    written as an empty one. Pages with a null id have no place in the order and form files of
    their own by the hash of their content; repeated rows are repeated records.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), warc_record(F.col("url"), F.col("html")).alias("record"))
    archive = F.when(F.col("page_id").isNotNull(), F.floor(F.col("page_id") / PAGES_PER_ARCHIVE)).otherwise(-1 - F.pmod(F.xxhash64("record"), F.lit(1 << 40)))
    laid = pages.select(archive.cast("long").alias("archive"), "page_id", F.octet_length("record").cast("long").alias("length"), F.sha2("record", 256).alias("order"), "record")
    inside = Window.partitionBy("archive").orderBy("page_id", "order").rowsBetween(Window.unboundedPreceding, 0)
    return laid.withColumn("offset", F.sum("length").over(inside) - F.col("length")).select("archive", "offset", "length", "page_id", "record")


def record_hashes(archives: DataFrame) -> DataFrame:
    """The leaves of an archive's tree: where each record lies and the hash of its bytes."""
    return archives.select("archive", "offset", "length", "page_id", F.sha2("record", 256).alias("hash"))


def _level(leaves: DataFrame, level: int) -> DataFrame:
    """Nodes of one level: `archive`, `place` (number of the offset range) and `hash`, which covers
    the hashes of the level below in order. Every level joins a bounded number of nodes."""
    if level == 0:
        below = leaves.select("archive", F.floor(F.col("offset") / RANGE_BYTES).alias("place"), F.struct("offset", "length", "hash").alias("child"))
    else:
        nodes = _level(leaves, level - 1)
        below = nodes.select("archive", F.floor(F.col("place") / FAN_OUT).alias("place"), F.struct("place", "hash").alias("child"))
    return below.groupBy("archive", "place").agg(F.sha2(F.to_json(F.array_sort(F.collect_list("child"))), 256).alias("hash"))


def audit_replicas(first: DataFrame, second: DataFrame) -> DataFrame:
    """Records that differ between two replicas of the same archives.

    Takes two frames like those of `write_archive`. Returns `archive`, `offset`, `length` (in the
    first replica where it has the record), `page_id`, `state` (`changed`, `missing` or `extra` in
    the second replica), `first_hash` and `second_hash`; equal replicas give no rows. Records that
    stand at the same offset in both are compared with each other.

    Records are hashed once. Their hashes are joined into trees over offset ranges; the roots are
    compared first, and each lower level only below nodes that differ.
    """
    sides = [saved(record_hashes(side), "record-hashes") for side in (first, second)]
    differing = None
    for level in range(LEVELS - 1, -1, -1):
        keys = ["archive", "place"]
        nodes = [_level(side if differing is None else side.join(differing, _under(side, differing, level + 1), "left_semi"), level) for side in sides]
        both = nodes[0].withColumnRenamed("hash", "left_hash").join(nodes[1].withColumnRenamed("hash", "right_hash"), keys, "full")
        differing = saved(both.where("NOT left_hash <=> right_hash").select(*keys), "differing-ranges")
    leaves = [side.join(differing, _under(side, differing, 0), "left_semi").withColumn("copy", F.row_number().over(Window.partitionBy("archive", "offset").orderBy("hash"))) for side in sides]
    a, b = (leaf.select("archive", "offset", "copy", *(F.col(c).alias(f"{c}_{k}") for c in ("length", "page_id", "hash"))) for leaf, k in zip(leaves, "ab", strict=True))
    return a.join(b, ["archive", "offset", "copy"], "full").where("NOT hash_a <=> hash_b").select(
        "archive",
        "offset",
        F.coalesce("length_a", "length_b").alias("length"),
        F.coalesce("page_id_a", "page_id_b").alias("page_id"),
        F.when(F.col("hash_b").isNull(), "missing").when(F.col("hash_a").isNull(), "extra").otherwise("changed").alias("state"),
        F.col("hash_a").alias("first_hash"),
        F.col("hash_b").alias("second_hash"),
    )


def _under(side: DataFrame, nodes: DataFrame, level: int) -> Column:
    """Whether a record lies in the offset range of a node of the given level."""
    return (side["archive"] == nodes["archive"]) & (F.floor(side["offset"] / (RANGE_BYTES * FAN_OUT**level)) == nodes["place"])
