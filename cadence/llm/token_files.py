"""Token ids in files of directly addressable codes, from which any token can be read by itself."""

from __future__ import annotations

import os
import struct
from array import array
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from cadence.llm.memo import WordMemo, texts_of
from cadence.llm.words import LOWER, NOT_SPACE, Words, running_sums, slices, span_hashes, text_bytes

MAGIC = b"DAC1"
#: 64-bit words of a bitmap between two entries of its rank directory.
RANK_STEP = 8

#: Kinds of bytes: 1 ASCII letters, 2 digits, 3 signs, 4 white space, 0 all that may act on neighbours.
KINDS = np.zeros(256, np.uint8)
KINDS[0x21:0x7F] = 3
KINDS[0x30:0x3A] = 2
KINDS[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = 1
KINDS[[ord("'"), ord("|")]] = 0
KINDS[~NOT_SPACE] = 4

#: Whether a text is cut between two neighbouring kinds.
PARTED = ~np.eye(5, dtype=bool)
PARTED[0, :4] = PARTED[:4, 0] = False
PARTED[2, 2] = True


def pack_codes(ids: np.ndarray) -> bytes:
    """Write ids level by level, one byte of each id per level.

    A level holds the next byte of every id that reaches it, a bitmap of the ids that go on to the
    level above, and the number of set bits before every RANK_STEP words of the bitmap. Layout:
    magic, number of levels (uint32), then for each level its length (uint64), bytes padded to a
    multiple of eight, bitmap (uint64 words) and directory (uint64).
    """
    rest, levels = ids.astype(np.uint32), []
    while len(rest) or not levels:
        more = rest > 0xFF
        bits = np.zeros(-(-len(rest) // 64) * 64, bool)
        bits[: len(rest)] = more
        bitmap = np.packbits(bits, bitorder="little").view("<u8")
        counts = np.add.reduceat(np.bitwise_count(bitmap).astype(np.uint64), np.arange(0, len(bitmap), RANK_STEP)) if len(bitmap) else np.empty(0, np.uint64)
        codes = (rest & 0xFF).astype(np.uint8).tobytes()
        levels.append(struct.pack("<Q", len(rest)) + codes + bytes(-len(codes) % 8) + bitmap.tobytes() + (np.cumsum(counts) - counts).astype("<u8").tobytes())
        rest = rest[more] >> np.uint32(8)
    return MAGIC + struct.pack("<I", len(levels)) + b"".join(levels)


class CodeReader:
    """Random access to the ids of one packed block."""

    def __init__(self, block: bytes):
        if block[:4] != MAGIC:
            raise ValueError("not a block of directly addressable codes")
        at, self.levels = 8, []
        for _ in range(struct.unpack_from("<I", block, 4)[0]):
            (size,) = struct.unpack_from("<Q", block, at)
            words = -(-size // 64)
            codes = np.frombuffer(block, np.uint8, size, at + 8)
            at += 8 + size + -size % 8
            bitmap = np.frombuffer(block, "<u8", words, at)
            ranks = np.frombuffer(block, "<u8", -(-words // RANK_STEP), at + 8 * words)
            at += 8 * (words + len(ranks))
            self.levels.append((codes, bitmap, ranks))

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def __getitem__(self, places: np.ndarray) -> np.ndarray:
        """The ids at the given places, in any order and number."""
        out = np.zeros(len(places), np.uint32)
        open_ids, places = np.arange(len(places)), np.asarray(places, np.int64)
        for level, (codes, bitmap, ranks) in enumerate(self.levels):
            out[open_ids] |= codes[places].astype(np.uint32) << np.uint32(8 * level)
            word, bit = places >> 6, (places & 63).astype(np.uint64)
            on = (bitmap[word] >> bit) & np.uint64(1) > 0
            if not on.any():
                break
            open_ids, word, bit = open_ids[on], word[on], bit[on]
            counts = np.bitwise_count(bitmap)
            before = np.cumsum(counts, dtype=np.int64) - counts if len(word) > len(bitmap) else None
            if before is None:  # few ids: count only from the last directory entry on
                places = ranks[word // RANK_STEP].astype(np.int64)
                for step in range(1, RANK_STEP):
                    inner = word % RANK_STEP >= step
                    places[inner] += counts[word[inner] - step]
            else:
                places = before[word]
            places += np.bitwise_count(bitmap[word] & ((np.uint64(1) << bit) - np.uint64(1)))
        return out


def _find_pieces(texts: pa.Array) -> Words:
    """Cut texts at white space and where ASCII letters, digits and signs meet.

    The tokenizer cuts there too and ignores case, so that far fewer distinct pieces than words are
    left. Apostrophes (contractions), bars (control tokens) and characters beyond ASCII can act on
    their neighbours; there, nothing is cut.
    """
    data, offsets = text_bytes(texts)
    if not (data == ord("|")).any():  # a control token counts in its exact case only
        accented = np.append(data[1:] >= 0x80, False)  # an accent joins some letters in one case only
        data = np.where(accented, data, LOWER[data])
    kind = KINDS[data]
    cut = np.ones(len(data) + 1, bool)
    cut[1:-1] = PARTED[kind[:-1], kind[1:]]
    cut[offsets] = True
    inside = NOT_SPACE[data]
    start, end = np.flatnonzero(cut[:-1] & inside), np.flatnonzero(cut[1:] & inside) + 1
    return Words(data, offsets, start, end, np.searchsorted(start, offsets), span_hashes(running_sums(data), start, end))


@lru_cache(1)
def _encoder(path: str) -> WordMemo:
    """Ids of pieces; a piece of ASCII letters needs no normalising and goes straight to the model."""
    from tokenizers import Tokenizer

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # tasks already use every core
    tokenizer = Tokenizer.from_file(path)
    model = tokenizer.model

    def encode(words: Words, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        ids, counts = array("I"), np.empty(len(which), np.int64)
        for k, text in enumerate(texts_of(words, which)):
            if text.isascii() and text.isalpha():
                found = [token.id for token in model.tokenize(text.lower())]
            else:
                found = tokenizer.encode(text, add_special_tokens=False).ids
            ids.extend(found)
            counts[k] = len(found)
        return np.array(ids, np.uint32), counts

    return WordMemo(encode)


def _packed(batches: Iterator[pa.RecordBatch], path: str, end_id: int) -> Iterator[pa.RecordBatch]:
    number = 0
    for batch in batches:
        for part in slices(batch):
            ids, counts = _encoder(path).sequences(_find_pieces(part.column("text")))
            closed = np.insert(ids, np.cumsum(counts), end_id)
            yield pa.RecordBatch.from_pydict(
                {
                    "part": pa.array([TaskContext.get().partitionId()], pa.int32()),
                    "number": pa.array([number], pa.int32()),
                    "n_tokens": pa.array([len(closed)], pa.int64()),
                    "doc_ids": pa.array([part.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                    "lengths": pa.array([counts + 1], pa.list_(pa.int64())),
                    "codes": pa.array([pack_codes(closed)], pa.binary()),
                }
            )
            number += 1


def write_token_files(documents: DataFrame, tokenizer: str, end_id: int, path: str) -> None:
    """Encode every text and write the ids, in ascending order of `doc_id`, as Parquet files.

    Takes `doc_id` and `text` and a file of the tokenizers library that ignores case, drops white
    space and parts letters, single digits and signs; `end_id` closes each document. A null text is empty. Each row of the files is a block of
    neighbouring documents: `part` and `number` order the blocks, `doc_ids` and `lengths` list its
    documents, and `codes` holds its ids (see `pack_codes`). Null ids come first; rows that repeat
    an id stand next to each other in any order.
    """
    ordered = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    pack = partial(_packed, path=tokenizer, end_id=end_id)
    ordered.mapInArrow(pack, "part int, number int, n_tokens long, doc_ids array<long>, lengths array<long>, codes binary").write.parquet(path)


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(batch.num_rows):
            ids = CodeReader(batch.column("codes")[k].as_py())
            lengths = batch.column("lengths")[k].values.to_numpy()
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column("doc_ids")[k].values,
                    "start": pa.array(batch.column("base")[k].as_py() + np.cumsum(lengths) - lengths),
                    "ids": pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(4 * np.append(0, np.cumsum(lengths))), pa.py_buffer(ids[np.arange(len(ids))].astype("<u4"))]).cast(pa.binary()),
                }
            )


def _block_bases(files: DataFrame) -> DataFrame:
    """The files' blocks with `base`, the number of tokens in all blocks before."""
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before = parts.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("earlier"))  # a row for each written partition
    inside = files.select("part", "number", (F.sum("n_tokens").over(Window.partitionBy("part").orderBy("number")) - F.col("n_tokens")).alias("inner"))
    bases = inside.join(before, "part").select("part", "number", (F.col("earlier") + F.col("inner")).alias("base"))
    return files.join(bases, ["part", "number"])


def read_token_files(spark, path: str) -> DataFrame:
    """The documents of token files: `doc_id`, `start` (ids of all documents before) and `ids`.

    `ids` is binary, as training loaders map it: little-endian unsigned 32-bit integers.
    """
    return _block_bases(spark.read.parquet(path)).mapInArrow(_unpacked, "doc_id long, start long, ids binary")


def token_digests(documents: DataFrame) -> DataFrame:
    """`doc_id`, `start`, `n_tokens` and `ids_crc32` (unsigned, of little-endian 32-bit ids)."""
    return documents.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
