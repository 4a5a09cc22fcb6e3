"""How far the sources of each language diverge in their use of words, in exact whole numbers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from cadence.llm.memo import texts_of
from cadence.llm.shared import saved
from cadence.llm.words import LETTERS, find_words, slices

#: Probabilities are whole numbers of this many parts.
SCALE = 1_000_000_000


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term, and documents with it, by language and source of each slice."""
    for batch in batches:
        for part in slices(batch):
            words = find_words(part.column("text"), LETTERS, lower=True)
            if not len(words.start):
                continue
            groups = part.select(["lang", "source"]).to_pandas()
            group = groups.groupby(["lang", "source"], sort=False).ngroup().to_numpy()
            _, term, example = _distinct(words.hashes)
            width = len(example)
            pairs, n = np.unique(words.text_of_word * width + term, return_counts=True)
            cells, of = np.unique(group[pairs // width] * width + pairs % width, return_inverse=True)
            first = groups.drop_duplicates()
            yield pa.RecordBatch.from_pydict(
                {
                    "lang": pa.array(first["lang"].to_numpy()[cells // width], pa.string()),
                    "source": pa.array(first["source"].to_numpy()[cells // width], pa.string()),
                    "term": pa.array(texts_of(words, example), pa.string()).take(pa.array(cells % width)),
                    "n": pa.array(np.bincount(of, n).astype(np.int64)),
                    "docs": pa.array(np.bincount(of).astype(np.int64)),
                }
            )


def _distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    values, example, inverse = np.unique(hashes, return_index=True, return_inverse=True)
    return values, inverse, example


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Squared difference of whole-number probabilities by the second one, rounded down."""
    return (p - q) * (p - q) // q


def _shared_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For all pairs of sources that share terms: what these terms add to the divergence beyond
    what each source's terms add while the other is taken to have none.

    Every entry of a term's list meets the entry `shift` places on, for one shift after the other,
    so memory follows the lists and not their pairs.
    """
    for batch in batches:
        lists = batch.column("uses")
        size = np.diff(lists.offsets.to_numpy())
        begin = np.repeat(np.cumsum(size) - size, size)
        length, entries = np.repeat(size, size), lists.flatten()
        source, p, zero = (entries.field(k).to_numpy() for k in range(3))
        lang = np.repeat(batch.column("lang").to_pandas().to_numpy(), size)
        place = np.arange(len(begin)) - begin
        found = []
        for shift in range(1, int(size.max(initial=1))):
            a = np.flatnonzero(length > shift)
            b = begin[a] + (place[a] + shift) % length[a]
            both = divergence(p[a], p[b]) - divergence(p[a], zero[b]) - divergence(zero[a], p[b]) + divergence(zero[a], zero[b])
            rows = pd.DataFrame({"lang": lang[a], "a": source[a], "b": source[b], "value": both})
            found.append(rows.groupby(["lang", "a", "b"], as_index=False)["value"].sum())
        if found:
            yield pa.RecordBatch.from_pandas(pd.concat(found).groupby(["lang", "a", "b"], as_index=False)["value"].sum(), preserve_index=False)


def _probability(count: Column | str, total: Column | str, kept: Column | str) -> Column:
    """1 + floor(SCALE * (count + 1) / (total + kept)), exact for every long."""
    wide = lambda c: (F.col(c) if isinstance(c, str) else c).cast("decimal(20,0)")
    return F.lit(1) + F.call_function("div", (wide(count) + 1) * F.lit(SCALE), wide(total) + wide(kept))


def _divergence(p: str, q: str) -> Column:
    return F.expr(f"({p} - {q}) * ({p} - {q}) div {q}")


def source_divergence(documents: DataFrame, least_documents: int = 3, top_terms: int = 200) -> DataFrame:
    """Rank, for every source of a language, the other sources by divergence and its own most
    telling terms.

    Takes `text`, `lang` and `source`; nulls are empty, and a language or source may be empty. Terms
    are runs of letters and non-ASCII characters, ASCII lower-cased. A language keeps the terms that
    at least `least_documents` of its documents (rows) have. A term with count c has the probability
    1 + floor(SCALE * (c + 1) / (all kept occurrences + number of kept terms)) in a source, and
    likewise in its language. Two probabilities diverge by floor((p - q)^2 / q).

    Returns `lang`, `source`, `part`, `item`, `value` and `rank`. In part `pair`, items are the other
    sources of the language, each with the sum over all kept terms (0 without any). In part `term`,
    items are the `top_terms` terms that occur in the source, and there more often than in the whole
    language. Ranks go by falling value, then by the item's UTF-8 bytes. Exact while a language keeps
    fewer than half a billion terms. An empty table gives no rows.

    Terms are never ranked one by one: those with equal counts in source and language form a cell,
    whose value is worked out once. Cells of equal value are merged, and their running sizes tell
    down to which value the ranks reach; only the terms of these cells are then looked up.
    """
    texts = documents.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")))
    counted = texts.mapInArrow(_count_terms, "lang string, source string, term string, n long, docs long")
    by_source = counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    terms = by_source.groupBy("lang", "term").agg(F.sum("n").alias("n_lang"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("uses"))
    terms = saved(terms.where(F.col("docs") >= least_documents).drop("docs"), "kept-terms")
    uses = terms.select("lang", "term", "n_lang", F.inline("uses"))

    languages = terms.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("n_lang").alias("total_lang"))
    totals = uses.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count("*").alias("used"))
    groups = texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(languages, "lang", "left").na.fill(0, ["total", "used", "kept", "total_lang"])
    groups = groups.withColumn("id", F.row_number().over(Window.partitionBy("lang").orderBy("source")).cast("long"))
    groups = saved(groups.withColumn("zero", F.when(F.col("kept") > 0, _probability(F.lit(0), "total", "kept"))), "sources")

    pairs = _rank(_pairs(uses, groups), "pair")
    return pairs.unionByName(_rank(_telling_terms(uses, groups, top_terms), "term").where(F.col("rank") <= top_terms))


def _rank(found: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return found.select("lang", "source", F.lit(part).alias("part"), "item", F.col("value").cast("long").alias("value"), F.row_number().over(order).alias("rank"))


def _pairs(uses: DataFrame, groups: DataFrame) -> DataFrame:
    """Every two sources of a language with their divergence over all kept terms."""
    used = uses.join(groups, ["lang", "source"]).select("lang", "term", "id", "zero", _probability("n", "total", "kept").alias("p"))
    lists = used.groupBy("lang", "term").agg(F.collect_list(F.struct("id", "p", "zero")).alias("uses")).where("size(uses) > 1").select("lang", "uses")
    shared = lists.mapInArrow(_shared_terms, "lang string, a long, b long, value long")

    other = groups.select("lang", F.col("id").alias("other"), F.col("zero").alias("other_zero"))
    cells = used.groupBy("lang", "id", "zero", "p").agg(F.count("*").alias("terms")).join(other, "lang").where("id != other")
    none = "(zero - other_zero) * (zero - other_zero) div other_zero"
    back = "(zero - other_zero) * (zero - other_zero) div zero"
    alone = cells.select("lang", F.inline(F.array(
        F.struct(F.col("id").alias("a"), F.col("other").alias("b"), (F.col("terms") * (_divergence("p", "other_zero") - F.expr(none))).alias("value")),
        F.struct(F.col("other").alias("a"), F.col("id").alias("b"), (F.col("terms") * (_divergence("other_zero", "p") - F.expr(back))).alias("value")),
    )))
    more = shared.unionByName(alone).groupBy("lang", "a", "b").agg(F.sum("value").alias("more"))
    both = groups.select("lang", "source", "kept", "zero", F.col("id").alias("a")).join(other.join(groups.select("lang", F.col("id").alias("other"), F.col("source").alias("item")), ["lang", "other"]).withColumnRenamed("other", "b"), "lang").where("a != b")
    value = F.coalesce(F.col("kept") * F.expr(none) + F.coalesce("more", F.lit(0)), F.lit(0))
    return both.join(more, ["lang", "a", "b"], "left").select("lang", "source", "item", value.alias("value"))


def _telling_terms(uses: DataFrame, groups: DataFrame, top: int) -> DataFrame:
    """The terms of each source that can take one of its first `top` ranks, ties included."""
    key = ["lang", "source", "n", "n_lang"]
    cells = uses.groupBy(*key).agg(F.count("*").alias("terms")).join(groups, ["lang", "source"])
    cells = cells.select(*key, "terms", _probability("n", "total", "kept").alias("p"), _probability("n_lang", "total_lang", "kept").alias("q")).where("p > q")
    cells = saved(cells.select(*key, "terms", _divergence("p", "q").alias("value")), "term-cells")
    falling = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    values = cells.groupBy("lang", "source", "value").agg(F.sum("terms").alias("terms")).withColumn("place", F.row_number().over(falling)).where(F.col("place") <= top)
    before = F.sum("terms").over(falling.rowsBetween(Window.unboundedPreceding, -1))
    reached = values.withColumn("before", F.coalesce(before, F.lit(0))).where(F.col("before") < top).groupBy("lang", "source").agg(F.min("value").alias("least"))
    chosen = cells.join(reached, ["lang", "source"]).where("value >= least").select(*key, "value")
    return uses.join(chosen, key).select("lang", "source", F.col("term").alias("item"), "value")
