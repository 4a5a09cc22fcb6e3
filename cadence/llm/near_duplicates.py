"""Near-duplicate texts by word shingles: bottom-k sketches propose pairs, full sets confirm them."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from cadence.llm.shared import components, lowest_reachable, saved
from cadence.llm.words import Words, find_words, mix, slices, window_hashes

#: Hash values that a sketch retains.
SKETCH_SIZE = 40
#: Neighbouring retained values that form one key of the inverted lists.
RUN = 3
#: Sets of up to this size are keyed by themselves without one member.
SMALL_SET = 5
#: Texts, and bytes of text, that one side of a tile holds on average at most.
TILE_TEXTS, TILE_BYTES = 1000, 8 << 20
#: Distinct shingles that a tile compares at a time.
TILE_COLUMNS = 4096


def shingle_sets(words: Words, length: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingle hashes, sorted. A text with fewer words than `length` has its
    whole word sequence as its one shingle; one without words has none."""
    every = (window_hashes(words.hashes, length) >> np.uint64(1)).view(np.int64)
    for low, high in zip(words.first[:-1], words.first[1:], strict=True):
        if high - low >= length:
            ordered = np.sort(every[low : high - length + 1])
            new = np.ones(len(ordered), bool)
            new[1:] = ordered[1:] != ordered[:-1]
            yield ordered[new]
        elif high > low:
            yield (mix(window_hashes(words.hashes[low:high], high - low)) >> np.uint64(1)).view(np.int64)
        else:
            yield np.empty(0, np.int64)


def _sketches(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            sets = list(shingle_sets(find_words(part.column("text"), lower=True), length))
            spread = [mix(s.view(np.uint64)) for s in sets]
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": part.column("doc_id"),
                    "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                    "set_a": pa.array(np.array([s.sum(dtype=np.uint64) for s in spread], np.uint64).view(np.int64)),
                    "set_b": pa.array(np.array([mix(s).sum(dtype=np.uint64) for s in spread], np.uint64).view(np.int64)),
                    "head": pa.array([s[:SKETCH_SIZE] for s in sets], pa.list_(pa.int64())),
                }
            )


def _overlaps(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Sizes of both full sets and of their intersection, for pairs of texts."""
    for batch in batches:
        for part in slices(batch, "text_a"):
            pairs = zip(*(shingle_sets(find_words(part.column(c), lower=True), length) for c in ("text_a", "text_b")), strict=True)
            sizes = [(len(a), len(b), len(np.intersect1d(a, b, assume_unique=True))) for a, b in pairs]
            size_a, size_b, common = np.array(sizes, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_pydict({"a": part.column("a"), "b": part.column("b"), "common": pa.array(common), "together": pa.array(size_a + size_b - common)})


def _confirmed(pairs: DataFrame, sketches: DataFrame, texts: DataFrame, length: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough.

    The smallest values of both sketches together sample the union; pairs whose estimate lies five
    standard errors below the threshold are dropped before any text is read.
    """
    share = percent / 100
    least = max(0.0, share - 5 * (share * (1 - share) / SKETCH_SIZE) ** 0.5)
    head = sketches.select("doc_id", "head")
    estimate = "size(array_intersect(slice(array_sort(array_union(head_a, head_b)), 1, {k}), array_intersect(head_a, head_b))) / least({k}, size(array_union(head_a, head_b)))".format(k=SKETCH_SIZE)
    likely = (
        pairs.join(head.toDF("a", "head_a"), "a").join(head.toDF("b", "head_b"), "b")
        .where(F.expr(estimate) >= least).select("a", "b")
    )
    return (
        likely.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
        .mapInArrow(partial(_overlaps, length=length), "a long, b long, common long, together long")
        .where(F.col("common") * 100 >= F.col("together") * percent).select("a", "b")
    )


def _tile_links(tile: pa.Table, length: int, percent: int) -> pa.Table:
    """Join up the texts of two blocks by the links between the blocks: one row (a, b) hangs each
    text on the first one that it reaches, however many links there are."""
    sets = [s for batch in tile.combine_chunks().to_batches() for part in slices(batch) for s in shingle_sets(find_words(part.column("text"), lower=True), length)]
    sizes = np.array([len(s) for s in sets])
    _, column, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = holders > 1
    row, column = np.repeat(np.arange(len(sets)), sizes)[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    block = tile.column("block").to_numpy()
    low, high = (np.flatnonzero(block == tile.column(side)[0].as_py()) for side in ("low", "high"))
    common = np.zeros((len(low), len(high)), np.float32)
    for begin in range(0, int(shared.sum()), TILE_COLUMNS):
        own = slice(*np.searchsorted(column, [begin, begin + TILE_COLUMNS]))
        holds = np.zeros((len(sets), TILE_COLUMNS), np.float32)
        holds[row[own], column[own] - begin] = 1
        common += holds[low] @ holds[high].T
    a, b = np.nonzero(common * 100.0 >= (sizes[low][:, None] + sizes[high] - common) * float(percent))
    root = lowest_reachable(len(sets), low[a], high[b])
    hung = np.flatnonzero(root != np.arange(len(sets)))
    ids = tile.column("doc_id").to_numpy()
    return pa.table({"a": pa.array(ids[hung], pa.int64()), "b": pa.array(ids[root[hung]], pa.int64())})


def _compared_in_tiles(groups: DataFrame, texts: DataFrame, length: int, percent: int) -> DataFrame:
    """Links (a, b) that join up the members of each group (pivot, doc_id) as far as they are alike.

    A group's members are dealt over blocks of bounded size, and each pair of blocks is a tile that
    one task compares on the full sets. Only the members travel, never their pairs.
    """
    members = groups.join(texts.select("doc_id", F.octet_length("text").alias("size")), "doc_id")
    blocks = members.groupBy("pivot").agg(F.ceil(F.greatest(F.count("*") / TILE_TEXTS, F.sum("size") / TILE_BYTES)).cast("int").alias("blocks"))
    dealt = (
        groups.join(blocks, "pivot").withColumn("block", F.expr("cast(pmod(xxhash64(doc_id), blocks) as int)"))
        .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
        .select("pivot", "doc_id", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )

    def compare(tile: pa.Table) -> pa.Table:
        return _tile_links(tile, length, percent)

    return dealt.join(texts, "doc_id").groupBy("pivot", "low", "high").applyInArrow(compare, "a long, b long")


def _inverted_lists(sketches: DataFrame) -> DataFrame:
    """(key, doc_id) of every key that at least two sets have.

    A key is a run of neighbouring retained values: alike sets share nearly all of their smallest
    values and so whole runs of them, while a shingle that is common everywhere makes no key by
    itself. A small set's keys are the set and the set without each one of its members.
    """
    runs = f"transform(sequence(0, size(head) - {RUN}), i -> xxhash64(slice(head, i + 1, {RUN})))"
    without_one = "transform(head, x -> xxhash64(array_remove(head, x)))"
    keys = F.expr(f"array_distinct(concat(if(size(head) >= {RUN}, {runs}, array()), if(size(head) <= {SMALL_SET}, concat(array(xxhash64(head)), if(size(head) > 1, {without_one}, array())), array())))")
    lists = sketches.select("doc_id", F.explode(keys).alias("key"))
    shared = lists.groupBy("key").agg(F.count("*").alias("length")).where("length > 1")
    return lists.join(shared, "key")


def near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Classes of documents linked by a Jaccard similarity of at least `percent` / 100.

    Takes `doc_id` and `text`. A document's set holds the distinct `shingle_words`-word shingles of
    its text with A-Z lower-cased; words are runs of bytes other than ASCII white space. Returns for
    each row `doc_id`, `n_shingles`, `component_id` (the smallest id reachable over links, its own
    included) and `kept` (it has that id). Null, empty and blank texts have empty sets and link with
    nothing, as do rows with a null id, whose component is null and which are kept. Rows that repeat
    an id are one document.

    Equal sets are merged first, so that copies cost one row each. The other sets meet in inverted
    lists over their sketches. In each list all are first compared with its most central member;
    only members that this leaves in different classes are then compared with each other. Pairs are
    filtered by their sketches and confirmed on the full sets. A pair at exactly 0.8 shares no list
    with a chance of about one in a million, any closer pair with less.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = saved(documents.mapInArrow(partial(_sketches, length=shingle_words), "doc_id long, n_shingles long, set_a long, set_b long, head array<long>"), "sketches")
    same = ["set_a", "set_b", "n_shingles"]
    filled = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = filled.groupBy(*same).agg(F.min("doc_id").alias("own_class"))
    distinct = filled.join(classes.select(F.col("own_class").alias("doc_id")), "doc_id", "left_semi")

    lists = saved(_inverted_lists(distinct), "inverted-lists")
    texts = saved(documents.join(lists.select("doc_id").distinct(), "doc_id", "left_semi"), "listed-texts")
    central = lists.groupBy("doc_id").agg(F.sum("length").alias("weight"))
    pivots = lists.join(central, "doc_id").groupBy("key").agg(F.max(F.struct("weight", -F.col("doc_id"))).alias("top")).select("key", (-F.col("top.col2")).alias("pivot"))
    groups = saved(lists.join(pivots, "key").select("pivot", "doc_id").distinct(), "groups")
    first = groups.where("doc_id != pivot").select(F.least("doc_id", "pivot").alias("a"), F.greatest("doc_id", "pivot").alias("b")).distinct()
    links = saved(_confirmed(first, distinct, texts, shingle_words, percent), "near-links")

    parts = groups.join(components(links), F.col("doc_id") == F.col("node"), "left").select("pivot", F.coalesce("component", "doc_id").alias("part"))
    split = parts.groupBy("pivot").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high").select("pivot")
    more = saved(_compared_in_tiles(groups.join(split, "pivot"), texts, shingle_words, percent), "tile-links")
    linked = components(links.unionByName(more))
    return (
        sketches.join(classes, same, "left").join(linked, F.col("own_class") == F.col("node"), "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "own_class", "doc_id")).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )
