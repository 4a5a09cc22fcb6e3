from pyspark.sql import functions as F

from cadence.llm.archives import audit_replicas, write_archive


def test_records_follow_each_other(spark):
    rows = [(3, "http://a/é", "<p>ü</p>"), (1, None, None), (5000, "http://b\r\n", "x"), (None, "u", "y"), (2, "u", "")]
    got = write_archive(spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 AS archive")).collect()
    files = {}
    for r in sorted(got, key=lambda r: (r.archive, r.offset)):
        assert r.offset == len(files.get(r.archive, b""))
        files[r.archive] = files.get(r.archive, b"") + r.record.encode()
        head, body = r.record.encode().split(b"\r\n\r\n", 1)
        assert int(dict(h.split(b": ", 1) for h in head.split(b"\r\n")[1:])[b"Content-Length"]) == len(body) - 4
    assert len(files) == 3 and files[0].count(b"WARC/1.1") == 3


def test_locates_every_difference(spark):
    pages = spark.range(9000).selectExpr("id AS page_id", "concat('http://host/', id) AS url", "repeat(concat('text ', id, ' '), 20 + id % 50) AS html")
    first = write_archive(pages)
    assert audit_replicas(first, first).count() == 0
    # Damage made up for this test: changed bytes, lost records and a record that only the copy has.
    second = first.where("page_id % 1777 != 5").withColumn("record", F.when(F.col("page_id") % 1234 == 7, F.translate("record", "e", "3")).otherwise(F.col("record")))
    second = second.unionByName(first.where("page_id = 8999").withColumn("offset", F.col("offset") + F.col("length")).withColumn("page_id", F.lit(9001).cast("long")))
    got = {(r.page_id, r.state) for r in audit_replicas(first, second).collect()}
    assert got == {(i, "missing") for i in range(5, 9000, 1777)} | {(i, "changed") for i in range(7, 9000, 1234)} | {(9001, "extra")}
    assert audit_replicas(first.limit(0), first.where("page_id < 10")).count() == 10
