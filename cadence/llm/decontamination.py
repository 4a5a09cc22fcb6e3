"""Benchmark passages inside documents, found with DataFrame functions alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from cadence.llm.shared import saved

SHINGLE = 5
#: Documents are probed at every STRIDE-th word. A window that is similar enough to an item of at
#: least LONG_WORDS words shares a run of more shingles than that with it. For shorter items, every
#: word is probed.
STRIDE = 4
LONG_WORDS = 8
#: Largest Hamming distance of two 64-bit fingerprints. One of their BLOCKS blocks then differs in at
#: most RADIUS // BLOCKS bits; FLIPS are the patterns that turn a block into every one that near.
RADIUS = 15
BLOCKS = 4
BLOCK_BITS = 64 // BLOCKS
FLIPS = [flip for flip in range(2**BLOCK_BITS) if flip.bit_count() <= RADIUS // BLOCKS]
#: Up to this many items, their blocks (about 0.1 MB an item) are broadcast.
BROADCAST_ITEMS = 1000


def words_of(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _hashed(text: Column) -> Column:
    """The text's words as 64-bit hashes."""
    return F.transform(words_of(text), lambda w: F.xxhash64(w))


def _shingles(words: str, stride: int = 1) -> Column:
    """Hashes of the SHINGLE-word sequences that start at every `stride`-th word."""
    return F.expr(f"if(size({words}) < {SHINGLE}, cast(array() as array<bigint>), transform(sequence(1, size({words}) - {SHINGLE - 1}, {stride}), i -> xxhash64(slice({words}, i, {SHINGLE}))))")


def fingerprint(words: str) -> Column:
    """64-bit SimHash of hashed words: each bit is the majority of that bit over the hashes."""
    return F.expr(f"""
        aggregate(sequence(0, 63), 0L, (all, b) -> all | if(
            2 * aggregate({words}, 0, (n, h) -> n + cast(shiftrightunsigned(h, b) & 1 as int)) > size({words}), shiftleft(1L, b), 0L))""")


def _starts(least: float) -> Column:
    """Starts of the windows of `n_words` words that can be similar enough, from the sorted `hits`.

    A window and an item of m shingles each differ in at most m (1 - least) / (1 + least) of them, so
    no more probes of the window miss; one that the text's end cuts short may have a probe less.
    Each start is found from the first hit of its window.
    """
    shingles = f"(n_words - {SHINGLE - 1})"
    misses = f"cast(floor({shingles} * {(1 - least) / (1 + least)}D + 1e-9D) AS int)"
    needed = f"greatest(({shingles} - 1) div {STRIDE} - {misses}, 1)"
    return F.expr(f"""
        flatten(transform(
            filter(transform(hits, (h, i) -> struct(h AS hit, if(i > 0, hits[i - 1], NULL) AS before, get(hits, cast(i + {needed} - 1 AS int)) AS enough)),
                   x -> (x.enough - x.hit) * {STRIDE} < {shingles}),
            x -> sequence(greatest((x.hit - {misses} - 1) * {STRIDE} + 1, coalesce(x.before * {STRIDE} + 1, {SHINGLE} - n_words)), x.hit * {STRIDE})))""")


def _block(fingerprint: str, k: str) -> str:
    return f"cast(shiftrightunsigned({fingerprint}, {k} * {BLOCK_BITS}) & {2**BLOCK_BITS - 1} AS int)"


def near_fingerprints(windows: DataFrame, items: DataFrame, small: bool) -> DataFrame:
    """Every pair of a window and an item of equal `n_words` whose fingerprints, `simhash` and
    `item_simhash`, differ in at most RADIUS bits: the columns of `windows`, and `item_simhash`.

    Items are listed under every block within reach of their own, so a window looks up only its own
    blocks, and few unlike items meet it. `small` broadcasts that list.
    """

    def blocks(fingerprint: str) -> Column:
        return F.posexplode(F.expr(f"transform(sequence(0, {BLOCKS - 1}), k -> {_block(fingerprint, 'k')})")).alias("block", "bits")

    listed = items.select("n_words", "item_simhash").distinct().select("*", blocks("item_simhash"))
    listed = listed.select("n_words", "item_simhash", "block", F.explode(F.transform(F.lit(FLIPS), lambda flip: flip.bitwiseXOR(F.col("bits")))).alias("bits"))
    return (
        windows.select("*", blocks("simhash")).join(listed.hint("broadcast" if small else "merge"), ["n_words", "block", "bits"])
        .withColumn("apart", F.col("simhash").bitwiseXOR(F.col("item_simhash")))
        .where(F.bit_count("apart") <= RADIUS)
        .where(F.expr(f"forall(sequence(0, {BLOCKS - 1}), k -> k >= block OR bit_count({_block('apart', 'k')}) > {RADIUS // BLOCKS})"))  # each pair once
        .select(*windows.columns, "item_simhash")
    )


def _similarity(words: str, others: str) -> Column:
    """Weighted Jaccard similarity of two texts' shingles: a shingle weighs as often as it occurs.

    As elements of arrays, the shingles and their overlap are computed once and not for each use.
    """

    def times(shingles: Column, x: Column) -> Column:
        return F.size(F.filter(shingles, lambda y: y == x))

    def similarity(pair: Column) -> Column:
        a, b = pair["a"], pair["b"]
        common = F.aggregate(F.array_intersect(a, b), F.lit(0), lambda n, x: n + F.least(times(a, x), times(b, x)))
        return F.transform(F.array(common), lambda c: c / (F.size(a) + F.size(b) - c))[0]

    return F.transform(F.array(F.struct(_shingles(words).alias("a"), _shingles(others).alias("b"))), similarity)[0]


def find_leaks(documents: DataFrame, benchmark: DataFrame, least: float = 0.8) -> DataFrame:
    """Places in documents that repeat a benchmark item: `doc_id`, `item_id`, `start` and `n_words`
    (the window, in words from 0) and `similarity`, the best one per document, item and start.

    Takes `doc_id` and `text`, and `item_id` and `text`. Windows have the item's number of words;
    their weighted SHINGLE-word similarity is at least `least`. Rows with a null text or id and
    items of fewer than SHINGLE words, which have no shingle, give nothing; rows that repeat an id are
    each searched.

    A document is probed at every STRIDE-th word for shingles of any item. A window that is similar
    enough misses few of its probes, so windows are placed at every start, and only there, that has
    hits enough for it. An item of fewer than LONG_WORDS words has so few shingles that a similar
    window begins with one of them: if there are such items, all shingles of the documents are looked
    up for them. A window's fingerprint meets the items of its size in blocks of bits, so that
    every item within RADIUS is compared; the shingles themselves then decide. Of two windows of an
    item that share half their words or more, only the more similar is returned, or else the first.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id IS NOT NULL AND text IS NOT NULL")
    items = (
        benchmark.where("item_id IS NOT NULL").select(F.col("item_id").cast("long").alias("item_id"), _hashed(F.col("text")).alias("item_words"))
        .where(F.size("item_words") >= SHINGLE).distinct()
        .withColumn("n_words", F.size("item_words")).withColumn("item_simhash", fingerprint("item_words"))
    )
    n_items, n_short = items.agg(F.count("*"), F.count_if(F.col("n_words") < LONG_WORDS)).first()
    known = items.select("n_words", F.explode(_shingles("item_words")).alias("shingle")).distinct()

    def hits(stride: int, searched: Column) -> DataFrame:
        probes = documents.select("doc_id", _hashed(F.col("text")).alias("words")).select("doc_id", F.posexplode(_shingles("words", stride)).alias("probe", "shingle"))
        return probes.join(known.where(searched), "shingle").groupBy("doc_id", "n_words").agg(F.array_sort(F.collect_set("probe")).alias("hits"))

    starts = hits(STRIDE, F.col("n_words") >= LONG_WORDS).select("doc_id", "n_words", _starts(least).alias("starts")).where("size(starts) > 0")
    if n_short:
        starts = starts.unionByName(hits(1, F.col("n_words") < LONG_WORDS).withColumnRenamed("hits", "starts"))
    # Places grow with the documents, so they are never a side to broadcast.
    places = saved(starts, "benchmark-places").groupBy("doc_id").agg(F.collect_list(F.struct("n_words", "starts")).alias("places"))
    zero = F.lit(0)

    def cut(words: Column) -> Column:
        return F.flatten(F.transform("places", lambda p: F.transform(p["starts"], lambda s: F.struct(
            F.greatest(s, zero).alias("start"), p["n_words"].alias("n_words"), F.slice(words, F.greatest(s, zero) + 1, p["n_words"] + F.least(s, zero)).alias("words")))))

    windows = (
        documents.join(places.hint("merge"), "doc_id")
        .select("doc_id", F.explode(F.flatten(F.transform(F.array(_hashed(F.col("text"))), cut))).alias("w"))  # as an element, the words are computed once
        .select("doc_id", "w.*").withColumn("simhash", fingerprint("words"))
    )
    near = (
        near_fingerprints(windows, items, small=n_items <= BROADCAST_ITEMS).join(items, ["n_words", "item_simhash"])
        .select("doc_id", "item_id", "start", "n_words", _similarity("words", "item_words").alias("similarity"))
    )
    found = near.where(F.col("similarity") >= least).groupBy("doc_id", "item_id", "start", "n_words").agg(F.max("similarity").alias("similarity"))
    around = "PARTITION BY doc_id, item_id, n_words ORDER BY start / n_words RANGE BETWEEN 0.5D PRECEDING AND 0.5D FOLLOWING"
    return found.withColumn("best", F.expr(f"max(struct(similarity, -start)) OVER ({around})")).where("best = struct(similarity, -start)").drop("best")
