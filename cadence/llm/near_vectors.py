"""Near-duplicate vectors: int8 tile products with error bounds, full precision for close calls."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from cadence.llm.shared import components, lowest_reachable, saved

#: Vectors of one label are spread over blocks of about this size; a task compares two blocks.
BLOCK_ROWS = 1024


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """int8 codes of unit vectors, each vector's step, and the exact length of its rounding error."""
    step = np.abs(unit).max(axis=1) / 127
    codes = np.rint(unit / step[:, None]).astype(np.int8)
    return codes, step, np.linalg.norm(unit - codes * step[:, None], axis=1)


def close_pairs(left: np.ndarray, right: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Indices of all row pairs with cosine >= `least` in double precision.

    The product of two quantised unit vectors is off by at most e + f + e * f, where e and f are the
    lengths of their rounding errors; only pairs within that reach of the threshold are recomputed.
    """
    norms = [np.linalg.norm(side, axis=1) for side in (left, right)]
    (p, s, e), (q, t, f) = (quantise(side / norm[:, None]) for side, norm in zip((left, right), norms, strict=True))
    exact = np.float32 if left.shape[1] * 127 * 127 < 2**24 else np.float64  # whole numbers stay exact
    near = (p.astype(exact) @ q.astype(exact).T) * s[:, None] * t[None, :]
    near += (e[:, None] + f[None, :]) + e[:, None] * f[None, :] + 1e-9
    a, b = np.nonzero(near >= least)
    sure = [np.einsum("ij,ij->i", left[a[k : k + 50_000]], right[b[k : k + 50_000]]) for k in range(0, len(a), 50_000)]
    kept = np.concatenate([np.empty(0), *sure]) / (norms[0][a] * norms[1][b]) >= least
    return a[kept], b[kept]


def _tile(table: pa.Table, least: float) -> pa.Table:
    """Compare the two blocks of a tile, or one block with itself."""
    table = table.sort_by("vec_id")
    ids, block = table.column("vec_id").to_numpy(), table.column("block").to_numpy()
    vectors = table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(ids), -1)
    low, high = table.column("low")[0].as_py(), table.column("high")[0].as_py()
    left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
    a, b = close_pairs(vectors[left], vectors[right], least) if len(left) and len(right) else (left[:0], right[:0])
    a, b = left[a], right[b]
    if low == high:
        a, b = a[a < b], b[a < b]
    links = np.bincount(a, minlength=len(ids)) + np.bincount(b, minlength=len(ids))
    some = links > 0
    return pa.table({"vec_id": ids[some], "links": links[some].astype(np.int64), "lowest": ids[lowest_reachable(len(ids), a, b)][some]})


def near_vectors(embeddings: DataFrame, least: float = 0.98) -> DataFrame:
    """Count the near duplicates of every vector of the same label and find their classes.

    Takes `vec_id`, `embedding` (an array of numbers) and `label`. Two vectors link when their
    labels are equal and not null, their lengths are equal, and their cosine in double precision is
    at least `least`. Returns for each row `vec_id`, `n_links` (vectors linked directly),
    `component_id` (smallest id reachable, its own included) and `kept` (it has that id). A null,
    empty or zero vector, one with a null or non-finite component, and a row with a null id link
    with nothing. Ids are unique.

    A label's vectors are hashed into blocks of bounded size and every pair of blocks is one small
    task, so a label with a third of all rows is many tasks. A task returns one row per linked
    vector, never its pairs.
    """
    embeddings = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"), "label")
    usable = "vec_id IS NOT NULL AND label IS NOT NULL AND exists(vector, x -> x != 0) AND forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('inf'))"
    usable = embeddings.where(usable).withColumn("width", F.size("vector"))
    blocks = usable.groupBy("label", "width").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    dealt = usable.join(blocks, ["label", "width"]).withColumn("block", F.expr("CAST(pmod(xxhash64(vec_id), blocks) AS int)"))
    tiles = dealt.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)"))).select(
        "vec_id", "vector", "label", "width", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    )

    def compared(table: pa.Table) -> pa.Table:
        return _tile(table, least)

    found = saved(tiles.groupBy("label", "width", "low", "high").applyInArrow(compared, "vec_id long, links long, lowest long"), "vector-links")
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    classes = components(found.select(F.col("vec_id").alias("a"), F.col("lowest").alias("b"))).toDF("vec_id", "component")
    return (
        embeddings.select("vec_id").join(counts, "vec_id", "left").join(classes, "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
    )
