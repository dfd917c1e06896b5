"""Packing tokenized documents into training sequences of fixed capacity.

Best fit over vectors: a sequence has three capacities, tokens, documents and attention
cost (the sum of squared piece lengths, what attention within documents costs). A piece
goes to the open sequence with the best score under every constraint, longest pieces first.

Pieces of one length are alike to this rule, so the packing is decided on the number of
pieces of each length, at most one number per token of capacity, whatever the corpus holds.
Sequences in the same state are handled as one range. Each piece then finds its place from
its rank among the pieces of its length.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.llm.storage import stored
from quayside.llm.token_counts import CHUNK, KEPT_CHUNKS, byte_letters
from quayside.operators.ranking import RANK, rank_within_groups

PIECES = "id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
# Documents whose pieces are sent on together.
ENCODED = 64


class ChunkEncoder(dict):
    """Token ids of texts, as little-endian unsigned 32-bit integers.

    A byte-level encoder treats the chunks of a text (words, numbers, signs, white space)
    one by one, so each chunk goes straight to the vocabulary's merges once and is kept.
    """

    def __init__(self, definition: str) -> None:
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(definition)
        self.merge = self.tokenizer.model.tokenize
        self.letters = {byte: letter for letter, byte in byte_letters().items()}
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= KEPT_CHUNKS:
            self.clear()
        spelled = chunk.encode().decode("latin-1").translate(self.letters)
        ids = self[chunk] = b"".join([t.id.to_bytes(4, "little") for t in self.merge(spelled)])
        return ids

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def ids(self, text: str) -> np.ndarray:
        if any(s in text for s in self.special):
            return np.frombuffer(self.whole(text), "<u4")
        return np.frombuffer(b"".join(map(self.__getitem__, CHUNK.findall(text))), "<u4")


@lru_cache(maxsize=2)
def load_encoder(definition: str) -> ChunkEncoder:
    """The encoder for the text of a tokenizer's JSON file, kept per Python worker."""
    return ChunkEncoder(definition)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, piece, start, length, ids_crc32): the token sequence of each text plus ``end_id``.

    Sequences longer than ``capacity`` are cut so that only the first piece may be shorter.
    ``ids_crc32`` is over the ids as little-endian unsigned 32-bit integers.
    """
    definition = Path(tokenizer).read_text(encoding="utf-8")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(definition)
        for batch in batches:
            for at in range(0, batch.num_rows, ENCODED):
                part, rows = batch.slice(at, ENCODED), []
                for doc, text in zip(part.column("id").to_pylist(), part.column("text").to_pylist()):
                    ids = np.append(encoder.ids(text or ""), np.uint32(end_id))
                    first = len(ids) % capacity or capacity
                    edges = [0, *range(first, len(ids) + 1, capacity)]
                    rows += [(doc, i, a, b - a, zlib.crc32(ids[a:b].tobytes()))
                             for i, (a, b) in enumerate(zip(edges, edges[1:]))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), *[pa.int64()] * 3))],
                    names=["id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(cut, PIECES)


class Run(NamedTuple):
    """``count`` pieces of one length, by rank, that go to consecutive sequences: ``each`` of
    them side by side in every sequence, from ``offset`` on."""

    length: int
    rank: int
    count: int
    each: int
    sequence: int
    offset: int


def plan(counts: dict[int, int], capacity: int, max_documents: int, max_attention: int,
         rule: str, weights: tuple[float, float, float]) -> tuple[list[Run], int]:
    """Runs that place all pieces, and the number of sequences.

    ``counts``: pieces by length. ``rule``: "norm" takes the sequence with the smallest
    weighted norm of what stays free, "dot" the largest weighted dot product of the piece
    and what is free; both per unit of capacity.
    """
    limit = np.array([capacity, max_documents, max_attention], float)
    scale = np.array(weights) / limit ** 2
    free, first, size = np.zeros((64, 3)), np.zeros(64, np.int64), np.zeros(64, np.int64)
    used, runs, total = 0, [], 0
    for length in sorted(counts, reverse=True):
        item = np.array([length, 1, length * length], float)
        rank, left = 0, counts[length]

        def place(state: np.ndarray, sequence: int, bins: int, each: int) -> None:
            """Puts ``each`` pieces in every one of ``bins`` sequences and notes their state."""
            nonlocal rank, left, used, free, first, size
            runs.append(Run(length, rank, bins * each, each, sequence, int(capacity - state[0])))
            rank, left = rank + bins * each, left - bins * each
            if used == len(free):
                free, first, size = np.r_[free, free * 0], np.r_[first, first], np.r_[size, size * 0]
            free[used], first[used], size[used] = state - each * item, sequence, bins
            used += 1

        while left:
            fits = np.flatnonzero((size[:used] > 0) & (free[:used] >= item).all(axis=1))
            if len(fits):
                rest = free[fits]
                score = ((rest - item) ** 2 @ scale) if rule == "norm" else -(rest * item) @ scale
                best = fits[np.argmin(score)]
                state, sequence, bins = free[best].copy(), int(first[best]), int(size[best])
            else:
                state, sequence, bins = limit.copy(), total, left
            each = min(int((state // item).min()), left)
            if left < bins * each:
                bins = left // each
            if len(fits):
                first[best], size[best] = sequence + bins, size[best] - bins
            else:
                total += bins
            place(state, sequence, bins, each)
        if used > 512 and (size[:used] > 0).mean() < 0.5:  # forget full ranges
            open_ = np.flatnonzero((size[:used] > 0) & (free[:used, 0] > 0))
            free[:len(open_)], first[:len(open_)], size[:len(open_)] = free[open_], first[open_], size[open_]
            used = len(open_)
    return runs, total


def pack(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2,
         max_documents: int | None = None, max_attention: int | None = None,
         weights: tuple[float, float, float] = (1.0, 1.0, 1.0),
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, piece, start, length, ids_crc32, sequence_id, offset): one row per piece.

    Every sequence holds at most ``capacity`` tokens, ``max_documents`` pieces and
    ``max_attention`` attention cost (the sum of squared piece lengths); by default the last two
    are as large as the tokens allow. What is left of all three chooses the sequence for a piece, by
    ``weights``. Both selection rules are tried on the counts and the one with fewer sequences is
    used. A null or empty text is one piece with the end token alone. Repeated rows are packed
    each on their own. A limit that can't hold the longest piece is an error.
    """
    max_documents = max_documents or capacity
    max_attention = max_attention or capacity ** 2
    pieces = stored(token_pieces(docs, tokenizer, capacity, end_id, id_col, text_col), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    if max(counts, default=0) ** 2 > max_attention:
        raise ValueError(f"max_attention must allow the longest piece: {max(counts)} squared")
    runs, _ = min((plan(counts, capacity, max_documents, max_attention, rule, weights) for rule in ("norm", "dot")),
                  key=lambda found: found[1])
    table = np.array(sorted(runs), np.int64).reshape(-1, 6)
    keys = (table[:, 0] << 48) + table[:, 1]
    place = T.StructType([T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    @F.arrow_udf(place)
    def placed(length: pa.Array, rank: pa.Array) -> pa.Array:
        length, rank = length.to_numpy(), rank.to_numpy() - 1
        _, first, _, each, sequence, offset = table[np.searchsorted(keys, (length << 48) + rank, side="right") - 1].T
        nth = rank - first
        return pa.StructArray.from_arrays([pa.array(sequence + nth // each), pa.array(offset + nth % each * length)],
                                          names=["sequence_id", "offset"])

    ranked = rank_within_groups(pieces, ["length"], [F.col("id"), F.col("piece"), F.col("ids_crc32")])
    return (ranked.withColumn("_at", placed("length", F.col(RANK).cast("long")))
            .select(F.col("id").alias(id_col), "piece", "start", "length", "ids_crc32", "_at.*"))
