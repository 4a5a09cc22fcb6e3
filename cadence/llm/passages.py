"""Removal of passages that already stand in an earlier document."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cadence.llm.shared import saved
from cadence.llm.words import Words, find_words, mix, slices, window_hashes

#: Shortest windows in words that a first level may have.
SHORTEST = 5


def level_lengths(window: int, shortest: int = SHORTEST) -> list[int]:
    """Window lengths of the levels: each twice the one before (or one more), up to the full window."""
    lengths = [window]
    while lengths[0] // 2 >= shortest:
        lengths.insert(0, lengths[0] // 2)
    return lengths


def _window_keys(words: Words, length: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For each full window inside one text: its first word, and the smallest hash of the
    `length`-word windows in it. Equal full windows have equal keys at every length, and
    neighbouring windows mostly share theirs, so few keys stand for all windows."""
    keys = window_hashes(words.hashes, length)
    have, need = 1, window - length + 1
    while have < need:  # minimum over `need` neighbours, by doubling
        step = min(have, need - have)
        keys = np.minimum(keys[: len(keys) - step], keys[step:]) if len(keys) > step else keys[:0]
        have += step
    text = words.text_of_word
    start = np.flatnonzero(text[: len(keys)] == text[window - 1 :][: len(keys)])
    return start, keys[start] if length == window else keys[start] >> np.uint64(24)


def _alive(keys: np.ndarray, text: np.ndarray, survivors: pa.Array, later: bool) -> np.ndarray:
    """Which keys are among the survivors of their own text; `later`: among those that an earlier
    document has too, which their lowest bit tells."""
    of = pc.list_parent_indices(survivors).to_numpy().astype(np.uint64)
    values = survivors.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
    chosen = values & np.uint64(1) > 0 if later else slice(None)
    own = mix((values >> np.uint64(1))[chosen] ^ mix(of[chosen]))
    return np.isin(mix(keys ^ mix(text.astype(np.uint64))), own)


def _sequence_hashes(words: Words, salt: int = 0x5851F42D4C957F2D) -> np.ndarray:
    """A 64-bit hash of each text's words in order."""
    place = (np.arange(len(words.start)) - np.repeat(words.first[:-1], words.counts)).astype(np.uint64)
    sums = np.zeros(len(place) + 1, np.uint64)
    np.cumsum(mix(words.hashes ^ mix(place + np.uint64(salt))), out=sums[1:])
    return sums[words.first[1:]] - sums[words.first[:-1]]


def _text_tags(words: Words) -> np.ndarray:
    """32 bits that tell the texts of one id apart, above 32 free bits for a place."""
    return _sequence_hashes(words) & np.uint64(0xFFFF_FFFF_0000_0000)


def _level_rows(batches: Iterator[pa.RecordBatch], length: int, before: int, window: int, places: bool) -> Iterator[pa.RecordBatch]:
    """(key, doc_id) of the windows that survive the level before; `places` adds their first word, with their text's tag."""
    for batch in batches:
        for part in slices(batch):
            words = find_words(part.column("text"))
            start, keys = _window_keys(words, length, window)
            text = words.text_of_word[start]
            if before:
                kept = _alive(_window_keys(words, before, window)[1], text, part.column("survivors"), places)
                start, keys, text = start[kept], keys[kept], text[kept]
            if length < window and len(keys):
                new = np.ones(len(keys), bool)
                new[1:] = (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])
                start, keys, text = start[new], keys[new], text[new]
            ids = part.column("doc_id").take(pa.array(text))
            columns = {"key": pa.array(keys.view(np.int64)), "doc_id": ids}
            if places:
                columns["place"] = pa.array((_text_tags(words)[text] | (start - words.first[text]).astype(np.uint64)).view(np.int64))
            yield pa.RecordBatch.from_pydict(columns)


def _sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A 128-bit hash of each text's words in order."""
    for batch in batches:
        for part in slices(batch):
            words = find_words(part.column("text"))
            halves = [_sequence_hashes(words).view(np.int64), _sequence_hashes(words, 0x14057B7EF767814F).view(np.int64)]
            yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "n_words": pa.array(words.counts.astype(np.int64)), "a": pa.array(halves[0]), "b": pa.array(halves[1])})


def _cut(batches: Iterator[pa.RecordBatch], window: int, carry: tuple[str, ...]) -> Iterator[pa.RecordBatch]:
    """Texts without the words that the windows at `places` cover."""
    for batch in batches:
        for part in slices(batch):
            words = find_words(part.column("text"))
            places = part.column("places")
            of = pc.list_parent_indices(places).to_numpy()
            values = places.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            own = (values.view(np.uint64) & np.uint64(0xFFFF_FFFF_0000_0000)) == _text_tags(words)[of]
            start = words.first[of[own]] + (values[own] & 0xFFFF_FFFF)
            cover = np.zeros(len(words.start) + 1, np.int64)
            np.add.at(cover, start, 1)
            np.subtract.at(cover, start + window, 1)
            copied = pc.fill_null(part.column("copied"), False).to_numpy(zero_copy_only=False)
            gone = (np.cumsum(cover[:-1]) > 0) | (copied & (words.counts >= window))[words.text_of_word]
            removed = np.bincount(words.text_of_word[gone], minlength=part.num_rows)
            texts = part.column("text").to_pylist()
            for row in np.flatnonzero(removed):
                low, high = words.offsets[row], words.offsets[row + 1]
                own = np.arange(words.first[row], words.first[row + 1])
                until = np.append(words.start[own[1:]], high) - low  # a word goes with the white space after it
                lost = gone[own]
                edges = np.zeros(high - low + 1, np.int64)
                edges[words.start[own[lost]] - low] += 1
                edges[until[lost]] -= 1
                texts[row] = words.data[low:high][np.cumsum(edges[:-1]) == 0].tobytes().decode()
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": part.column("doc_id"),
                    "text": pa.array(texts, pa.string()),
                    "n_words": pa.array(words.counts.astype(np.int64)),
                    "n_removed": pa.array(removed.astype(np.int64)),
                    **{name: part.column(name) for name in carry},
                }
            )


def drop_repeated_passages(documents: DataFrame, window: int = 13, shortest: int = SHORTEST, carry: tuple[str, ...] = ()) -> DataFrame:
    """Cut every word covered by a `window`-word sequence that also starts in a document with a
    smaller id.

    Takes `doc_id` and `text`; of the other columns, those named in `carry` are returned too. Words are runs of bytes other than ASCII
    white space, compared as they are. Returns, for each row, `doc_id`, `text` (the cut words go
    with the white space after them; a text that loses nothing is unchanged, null stays null),
    `n_words` and `n_removed`. Empty, null and short texts lose nothing. Rows that repeat an id are
    parts of one document: they never count against each other. Rows with a null id are kept whole.

    Whole copies are found first by a hash of all their words; they lose everything and take no
    further part. An id counts as a copy only if all its rows are. The other documents' windows are
    compared level by level: a window goes on to twice the length only if its key at the present
    length stands in two documents, and most never do. At the lower levels a window's
    key is its smallest sub-window hash, so that few rows stand for all windows. Sequences are
    compared by 64-bit hashes. A passage shared by very many documents is one skewed join key of
    narrow rows; its smallest id is found with partial aggregates before the shuffle.
    """
    whole = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), *carry)
    documents = whole.select("doc_id", "text")
    lengths = level_lengths(window, shortest)
    before, survivors = 0, None
    sequences = saved(documents.where("doc_id IS NOT NULL").mapInArrow(_sequences, "doc_id long, n_words long, a long, b long").where(F.col("n_words") >= window), "word-sequences")
    same = ["n_words", "a", "b"]
    earliest = saved(sequences.groupBy(*same).agg(F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest")).where("earliest < latest"), "repeated-sequences")
    several = sequences.groupBy("doc_id").agg(F.count("*").alias("n_rows")).where("n_rows > 1")
    copied = sequences.join(earliest, same).where("doc_id > earliest").groupBy("doc_id").agg(F.count("*").alias("n_copied"))
    copies = saved(copied.join(several, "doc_id", "left").where("n_copied = coalesce(n_rows, 1)").select("doc_id"), "whole-copies")
    documents = documents.join(copies, "doc_id", "left_anti")
    for length in lengths:
        last = length == window
        texts = documents if survivors is None else documents.join(survivors, "doc_id", "left")
        rows = partial(_level_rows, length=length, before=before, window=window)
        repeated = (
            texts.mapInArrow(partial(rows, places=False), "key long, doc_id long")
            .groupBy("key").agg(F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest"))
            .where("earliest < latest").select("key", "earliest")
        )
        repeated = saved(repeated, "repeated-keys")  # few of all keys; and a join with a table can split a hot key
        found = texts.mapInArrow(partial(rows, places=last), "key long, doc_id long" + ", place long" * last).join(repeated, "key")
        if last:
            places = found.where("doc_id > earliest").groupBy("doc_id").agg(F.collect_list("place").alias("places"))
        else:
            marked = F.col("key") * 2 + (F.col("doc_id") > F.col("earliest")).cast("int")
            survivors = found.groupBy("doc_id").agg(F.collect_list(marked).alias("survivors"))
            before = length
    places = places.withColumn("copied", F.lit(False)).unionByName(copies.select("doc_id", F.lit(None).cast("array<long>").alias("places"), F.lit(True).alias("copied")))
    schema = StructType([*whole.select("doc_id", "text").schema, StructField("n_words", LongType()), StructField("n_removed", LongType()), *(whole.schema[name] for name in carry)])
    return whole.join(places, "doc_id", "left").mapInArrow(partial(_cut, window=window, carry=carry), schema)
