"""Compression of vectors to one byte per part, with codebooks trained by whole-number k-means."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from cadence.llm.shared import saved

#: Components are counted in steps of 1 / STEPS.
STEPS = 1024
#: Vectors that a task searches at once.
ROWS_AT_ONCE = 8192


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    away = a - b
    return np.einsum("ij,ij->i", away, away)


class Codebook:
    """The entries of one part position, each with all entries in order of their distance from it."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        between = np.array([_squares(entries, entry) for entry in entries])
        self.neighbours = np.argsort(between, axis=1, kind="stable")
        self.distances = np.take_along_axis(between, self.neighbours, axis=1)

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each part, the lowest of equal ones, and its squared distance.

        A search goes through the neighbour list of the best entry so far. A better entry moves it
        to the start of that one's list; entries visited before are passed over. By the triangle
        inequality nothing beyond twice the best distance can be as near, so the search ends there.
        All parts advance together, one list place at a time.
        """
        size = len(self.entries)
        best = np.abs(parts[:, :1] - self.entries[None, :, 0]).argmin(axis=1)
        least = _squares(parts, self.entries[best])
        visited = np.zeros((len(parts), size), bool)
        visited[np.arange(len(parts)), best] = True
        place = np.zeros(len(parts), np.int64)
        active = np.arange(len(parts))
        while len(active):
            place[active] += 1
            active = active[place[active] < size]
            active = active[self.distances[best[active], place[active]] <= 4 * least[active]]
            candidate = self.neighbours[best[active], place[active]]
            new = ~visited[active, candidate]
            row, candidate = active[new], candidate[new]
            visited[row, candidate] = True
            distance = _squares(parts[row], self.entries[candidate])
            better = (distance < least[row]) | ((distance == least[row]) & (candidate < best[row]))
            row = row[better]
            best[row], least[row], place[row] = candidate[better], distance[better], 0
        return best, least


def _whole_parts(vectors: pa.Array, parts: int) -> np.ndarray:
    """Vectors as whole numbers, cut into parts: (vector, part, position in the part)."""
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return np.floor(values * STEPS).astype(np.int64).reshape(len(vectors), parts, -1)


def _coded(batch: pa.RecordBatch, books: list[Codebook]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    for low in range(0, batch.num_rows, ROWS_AT_ONCE):
        rows = batch.slice(low, ROWS_AT_ONCE)
        vectors = _whole_parts(rows.column("vector"), len(books))
        found = [book.nearest(vectors[:, k]) for k, book in enumerate(books)]
        yield rows, vectors, np.column_stack([f[0] for f in found]), sum(f[1] for f in found)


def _sums(batches: Iterator[pa.RecordBatch], books: list[Codebook]) -> Iterator[pa.RecordBatch]:
    """By part and entry: how many vectors chose the entry in this task, and their sums."""
    size, width = books[0].entries.shape
    sums, counts = np.zeros((len(books) * size, width), np.int64), np.zeros(len(books) * size, np.int64)
    for batch in batches:
        for _, vectors, codes, _ in _coded(batch, books):
            for k in range(len(books)):
                order = np.argsort(codes[:, k], kind="stable")
                entry, first = np.unique(codes[order, k], return_index=True)
                sums[k * size + entry] += np.add.reduceat(vectors[order, k], first)
                counts[k * size + entry] += np.diff(np.append(first, len(order)))
    used = np.flatnonzero(counts)
    at = np.repeat(used, width)
    yield pa.RecordBatch.from_pydict({
        "entry": pa.array(at), "position": pa.array(np.tile(np.arange(width), len(used))),
        "total": pa.array(sums[used].ravel()), "n": pa.array(counts[at]),
    })


def _codes(batches: Iterator[pa.RecordBatch], books: list[Codebook]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, _, codes, error in _coded(batch, books):
            texts = [code.hex() for code in codes.astype(np.uint8).view(f"V{codes.shape[1]}").ravel().tolist()]
            yield pa.RecordBatch.from_pydict({"vec_id": rows.column("vec_id"), "label": rows.column("label"), "code": pa.array(texts, pa.string()), "error": pa.array(error)})


def compress_vectors(embeddings: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> DataFrame:
    """Code every vector as the nearest codebook entry of each of its `parts` equal parts.

    Takes `vec_id`, `embedding` (an array of numbers) and `label` (of any type that can be grouped).
    A component x counts as floor(1024 * x). Each part position has a codebook of at most 256
    `entries`, at first the parts of the vectors with the smallest ids. In each of the `rounds` every
    vector's part chooses its nearest entry (the lower index of equally near ones), and each chosen
    entry moves to the floor of its parts' mean. All arithmetic is in whole numbers, so results do
    not depend on how rows are spread.

    Returns for each vector `vec_id`, `code` (two hex digits per part), `error` (its squared
    distances, summed over the parts), `label_error` (the errors of its label summed, nulls together)
    and `codebooks_sha256` (a digest of all final entries).

    Rows are left out if the vector is null or empty, has a null or non-finite component or one so
    large that squares would not fit 64 bits (beyond 262,144 for parts of 16), or is not as long as the vector
    with the smallest id. Rows with a null id come last and are coded; repeated ids are coded row by
    row. A vector that does not part evenly is filled up with zeros. An empty table gives no rows.

    The caller gets only the codebooks: one row per entry and position in each round.
    """
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"), "label")
    fits = f"abs(x) * sqrt(ceil(size(vector) / {parts})) < 1048576"
    rows = rows.where(f"size(vector) > 0 AND forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND {fits})")
    first = rows.orderBy(F.col("vec_id").asc_nulls_last(), "vector").select("vector").limit(entries)
    seeds = [r.vector for r in first.collect()]
    length = len(seeds[0]) if seeds else parts
    rows = rows.where(F.size("vector") == length)
    if length % parts:
        rows = rows.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0.0), parts - length % parts)))
        seeds = [s + [0.0] * (parts - length % parts) for s in seeds]
    seeds = [s for s in seeds if len(s) == len(seeds[0])]
    if not seeds:
        return rows.select("vec_id", F.lit("").alias("code"), F.lit(0).cast("long").alias("error"), F.lit(0).cast("long").alias("label_error"), F.lit("").alias("codebooks_sha256"))
    book = _whole_parts(pa.array(seeds), parts).transpose(1, 0, 2)
    for _ in range(rounds):
        moved = rows.select("vector").mapInArrow(partial(_sums, books=[Codebook(b) for b in book]), "entry long, position long, total long, n long")
        means = moved.groupBy("entry", "position").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).toPandas()
        book = book.copy()
        part, entry = np.divmod(means["entry"].to_numpy(), book.shape[1])
        book[part, entry, means["position"]] = means["total"].to_numpy() // means["n"].to_numpy()
    coded = saved(rows.mapInArrow(partial(_codes, books=[Codebook(b) for b in book]), rows.select("vec_id", "label").schema.add("code", "string").add("error", "long")), "vector-codes")
    totals = saved(coded.groupBy("label").agg(F.sum("error").alias("label_error")), "label-errors").withColumnRenamed("label", "same")
    digest = hashlib.sha256(",".join(map(str, book.ravel().tolist())).encode()).hexdigest()
    return coded.join(totals, F.col("label").eqNullSafe(F.col("same"))).select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
