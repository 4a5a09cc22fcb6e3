"""SentencePiece encoding and decoding: the best segmentation by total piece score, many words at once."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from cadence.llm.memo import WordMemo
from cadence.llm.words import Words, running_sums, slices, span_hashes, text_bytes

#: How far a byte that no piece covers lies below the lowest score.
BYTE_PENALTY = 10.0


class PieceTable:
    """The pieces of a SentencePiece model with byte fallback, as sorted hash keys.

    A piece's mark for white space is a plain space here, and text is taken as it is, so that
    every text, with any run of spaces or any character, comes back exactly.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        if (self.byte_ids == model.unk_id()).any():
            raise ValueError("the model has no byte pieces")
        spelled = {i: model.id_to_piece(i).replace("▁", " ").encode() for i in ids if not model.is_byte(i)}
        scores = np.array([model.get_score(i) for i in spelled])
        texts = [*spelled.values()]
        ends = np.cumsum([len(t) for t in texts])
        data = np.frombuffer(b"".join(texts), np.uint8)
        keys = span_hashes(running_sums(data), ends - [len(t) for t in texts], ends)
        order = np.argsort(keys)
        self.keys, self.ids, self.scores = keys[order], np.array([*spelled], np.int32)[order], scores[order]
        self.longest = max(map(len, texts))
        self.floor = scores[scores > -1e8].min() - BYTE_PENALTY
        self.seen = np.zeros(1 << 20, bool)  # most spans are no piece; this tells without a search
        self.seen[self.keys & np.uint64((1 << 20) - 1)] = True
        table = [b""] * model.get_piece_size()
        for i, t in spelled.items():
            table[i] = t
        for b, i in enumerate(self.byte_ids.tolist()):
            table[i] = bytes([b])
        self.length = np.array([len(t) for t in table], np.int64)
        self.start = np.cumsum(self.length) - self.length
        self.data = np.frombuffer(b"".join(table), np.uint8)

    def probe(self, hashes: np.ndarray) -> np.ndarray:
        """The row of each hash among the sorted keys, or -1."""
        rows = np.full(hashes.shape, -1)
        maybe = self.seen[hashes & np.uint64((1 << 20) - 1)]
        wanted = hashes[maybe]
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        rows[maybe] = np.where(self.keys[at] == wanted, at, -1)
        return rows

    def segment(self, words: Words, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of the chosen words. Words of one length advance together, byte by byte."""
        sums = running_sums(words.data)
        start, size = words.start[which], words.end[which] - words.start[which]
        counts, places, pieces = np.zeros(len(which), np.int64), [], []
        order = np.argsort(size, kind="stable")
        for group in np.split(order, np.flatnonzero(np.diff(size[order])) + 1) if len(order) else []:
            begin, length = start[group], int(size[group[0]])
            best = np.zeros((len(group), length + 1))
            back = np.zeros((len(group), length + 1), np.int32)
            step = np.ones((len(group), length + 1), np.int32)
            for end in range(1, length + 1):
                reach = np.arange(min(end, self.longest), 0, -1)
                rows = self.probe(span_hashes(sums, begin[:, None] + end - reach, begin[:, None] + end))
                score = np.where(rows >= 0, self.scores[rows], -np.inf)
                single = rows[:, -1] < 0
                score[single, -1] = self.floor
                score += best[:, end - reach]
                top = score.argmax(axis=1)
                each = np.arange(len(group))
                best[:, end], step[:, end] = score[each, top], reach[top]
                byte = single & (top == len(reach) - 1)
                back[:, end] = np.where(byte, self.byte_ids[words.data[begin + end - 1]], self.ids[rows[each, top]])
            at, live, turn = np.full(len(group), length), np.arange(len(group)), 0
            while len(live):
                places.append(np.stack([group[live], np.full(len(live), -turn)]))
                pieces.append(back[live, at[live]])
                at[live] -= step[live, at[live]]
                counts[group[live]] += 1
                live, turn = live[at[live] > 0], turn + 1
        if not pieces:
            return np.empty(0, np.int32), counts
        word, turn = np.concatenate(places, axis=1)
        return np.concatenate(pieces)[np.lexsort((turn, word))], counts


@lru_cache(1)
def _table(path: str) -> tuple[PieceTable, WordMemo]:
    table = PieceTable(path)
    return table, WordMemo(table.segment)


def _units(texts: pa.Array) -> Words:
    """Cut texts where spaces begin; no piece reaches over such a place. A text that is not empty
    gets a leading space first, as SentencePiece gives it."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    texts = pc.if_else(pc.equal(pc.binary_length(texts), 0), "", pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), texts, pa.scalar("", pa.large_string())))
    data, offsets = text_bytes(texts)
    space = data == 0x20
    begins = space.copy()
    begins[1:] &= ~space[:-1]
    begins[offsets[:-1][np.diff(offsets) > 0]] = True
    start = np.flatnonzero(begins)
    end = np.append(start[1:], len(data))[: len(start)]
    return Words(data, offsets, start, end, np.searchsorted(start, offsets), span_hashes(running_sums(data), start, end))


def _encode(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    _, memo = _table(path)
    for batch in batches:
        for part in slices(batch):
            ids, counts = memo.sequences(_units(part.column("text")))
            yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "ids": pa.ListArray.from_arrays(np.append(0, np.cumsum(counts)).astype(np.int32), pa.array(ids, pa.int32()))})


def _decode(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    table, _ = _table(path)
    for batch in batches:
        ends = np.asarray(batch.column("ids").offsets)
        every = np.asarray(batch.column("ids").values)
        cuts = np.flatnonzero(np.diff((ends[:-1] - ends[:1]) >> 20)) + 1  # about a million ids at a time
        for low, high in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows], strict=True):
            ids = every[ends[low] : ends[high]]
            length = table.length[ids]
            done = np.cumsum(length)
            data = table.data[np.repeat(table.start[ids] - (done - length), length) + np.arange(done[-1] if len(done) else 0)]
            cuts = np.append(0, done)[ends[low : high + 1] - ends[low]]
            texts = [data[a + 1 : b].tobytes().decode(errors="replace") for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id").slice(low, high - low), "ids": batch.column("ids").slice(low, high - low), "text": pa.array(texts, pa.string())})


def encode_pieces(documents: DataFrame, model: str) -> DataFrame:
    """Piece ids of every text: `doc_id` and `ids`, one row per row.

    Takes `doc_id` and `text` and the file of a SentencePiece model with byte pieces. Of all ways to
    cut a text into pieces it takes one with the highest total score (the unigram rule, also for a
    model whose scores are merge ranks); a byte that no piece covers becomes its byte piece. A null
    or empty text has no ids.
    """
    frame = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return frame.mapInArrow(partial(_encode, path=model), "doc_id long, ids array<int>")


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """The texts of `doc_id` and `ids`: adds `text`, exactly as it was encoded (null as empty)."""
    return encoded.select("doc_id", "ids").mapInArrow(partial(_decode, path=model), "doc_id long, ids array<int>, text string")
