"""Finding documents that contain benchmark items, also with their passages reordered.

Greedy string tiling: a document and an item are compared once they share a run of words
(a seed). The longest common run of words not yet marked is marked in both, again and
again, until none of the seed's length is left. An item counts as leaked if the marked
runs, in whatever order they stand in the document, cover enough of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.storage import stored

BASE = 0x9E3779B97F4A7C15 | 1
# Characters of benchmark text that are held in memory at once.
BLOCK_CHARS = 32_000_000
SCHEMA = "id bigint, item string, coverage double, n_tiles int, n_words int"


def plain_words(text: Column) -> Column:
    """Lower-cased runs of letters, marks and digits: punctuation doesn't hide a match."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0))


def window_hashes(ids: np.ndarray, length: int) -> np.ndarray:
    """Karp-Rabin hash (mod 2^64) of every window of ``length`` word ids, by doubling."""
    total, done, power = None, 0, ids.astype(np.uint64) + np.uint64(1)
    span = 1
    n = len(ids) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    while True:
        if length & span:
            part = power[done:done + n]
            total = part if total is None else total * np.uint64(pow(BASE, span, 1 << 64)) + part
            done += span
        if done == length:
            return total
        power = power[:-span] * np.uint64(pow(BASE, span, 1 << 64)) + power[span:]
        span *= 2


def _shared(doc: np.ndarray, item: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Starts (document, item) of windows of free words that both have, one per item start."""
    def free(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        used = np.cumsum(np.r_[0, ids < 0])
        starts = np.flatnonzero(used[length:] == used[:-length]) if len(ids) >= length else np.zeros(0, int)
        return starts, window_hashes(ids, length)[starts]
    (a, left), (b, right) = free(doc), free(item)
    if not len(a) or not len(b):
        return []
    order = np.argsort(left, kind="stable")
    at = np.minimum(np.searchsorted(left[order], right), len(a) - 1)
    return [(int(a[order[i]]), int(s)) for i, s, h in zip(at, b, right)
            if left[order[i]] == h and np.array_equal(doc[a[order[i]]:a[order[i]] + length], item[s:s + length])]


def tile(doc: np.ndarray, item: np.ndarray, shortest: int) -> list[int]:
    """Lengths of the tiles: longest common runs of at least ``shortest`` words, marked one
    after another so that no word of either side is used twice. Negative ids match nothing."""
    doc, item, tiles = doc.copy(), item.copy(), []
    longest = len(item)
    while longest >= shortest:
        found = _shared(doc, item, longest)
        if not found:  # a common run of some length has common runs of every smaller length
            low, high = shortest - 1, longest - 1
            while low < high:
                middle = (low + high + 1) // 2
                if _shared(doc, item, middle):
                    low = middle
                else:
                    high = middle - 1
            longest = low
            continue
        for a, b in found:
            if (doc[a:a + longest] >= 0).all() and (item[b:b + longest] >= 0).all():
                doc[a:a + longest] = item[b:b + longest] = -1
                tiles.append(longest)
    return tiles


class Items:
    """Benchmark items of one block, indexed by the hash of each run of ``shortest`` words."""

    def __init__(self, items: list[tuple[str, list[str]]], shortest: int) -> None:
        self.shortest = shortest
        self.words = pa.array(sorted({w for _, words in items for w in words}), pa.string())
        place = {w: i for i, w in enumerate(self.words.to_pylist())}
        self.names = [name for name, _ in items]
        self.items = [np.array([place[w] for w in words], np.int64) for _, words in items]
        seeds = [window_hashes(ids, shortest) for ids in self.items]
        hashes = np.concatenate(seeds) if seeds else np.zeros(0, np.uint64)
        owner = np.repeat(np.arange(len(seeds)), [len(s) for s in seeds])
        start = np.concatenate([np.arange(len(s)) for s in seeds]) if seeds else np.zeros(0, int)
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.owner, self.start = hashes[order], owner[order], start[order]

    def leaks(self, tokens: pa.ListArray, coverage: float) -> Iterator[tuple[int, str, float, int, int]]:
        """(row, item, coverage, tiles, words) for each document row and item it contains."""
        if not len(self.hashes):
            return
        ids = pc.fill_null(pc.index_in(tokens.flatten(), value_set=self.words), -1).to_numpy().astype(np.int64)
        ends = np.cumsum(tokens.value_lengths().fill_null(0).to_numpy())
        k = self.shortest
        hashes = window_hashes(ids, k)
        unknown = np.cumsum(np.r_[0, ids < 0])
        at = np.flatnonzero(unknown[k:] == unknown[:-k]) if len(ids) >= k else np.zeros(0, int)
        row = np.searchsorted(ends, at, side="right")
        inside = at + k <= ends[row] if len(at) else np.zeros(0, bool)
        at, row = at[inside], row[inside]
        low = np.searchsorted(self.hashes, hashes[at])
        hit = self.hashes[np.minimum(low, len(self.hashes) - 1)] == hashes[at]
        at, row, low = at[hit], row[hit], low[hit]
        for r in np.unique(row):
            mine = slice(*np.searchsorted(row, [r, r + 1]))
            starts, first = at[mine], low[mine]
            # Item positions that seeds of this document reach: no tiling can cover more.
            seeds, where = np.unique(first, return_inverse=True)
            last = np.searchsorted(self.hashes, self.hashes[seeds], side="right")
            span = np.concatenate([np.arange(a, b) for a, b in zip(seeds, last)])
            of_seed = np.repeat(np.arange(len(seeds)), last - seeds)
            for item in np.unique(self.owner[span]):
                own = self.owner[span] == item
                words = self.items[item]
                reach = np.zeros(len(words), bool)
                reach[(self.start[span[own]][:, None] + np.arange(k)).reshape(-1)] = True
                if reach.sum() < coverage * len(words):
                    continue
                near = starts[np.isin(where, of_seed[own])]
                places = np.unique((near[:, None] + np.arange(k)).reshape(-1))
                gaps = np.flatnonzero(np.diff(places) > 1) + 1
                tiles = tile(np.insert(ids[places], gaps, -1), words, k)
                if sum(tiles) >= coverage * len(words):
                    yield int(r), self.names[item], sum(tiles) / len(words), len(tiles), sum(tiles)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, shortest: int = 5, coverage: float = 0.8,
                    id_col: str = "doc_id", text_col: str = "text",
                    item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(id, item, coverage, n_tiles, n_words): one row per document and benchmark item of
    which tiles of at least ``shortest`` words cover the share ``coverage`` or more.

    Words are compared in lower case without punctuation. Items that are null or have
    fewer than ``shortest`` words can't be told from ordinary prose and match nothing. An
    item id that stands for several texts is tested with each; repeated documents give
    repeated rows. The benchmark is held in memory in blocks of bounded size and each block
    is run against all documents, so it may be larger than memory.
    """
    items = (benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text"))
             .distinct().select("item", plain_words(F.col("text")).alias("words"), F.length("text").alias("n")))
    size = items.agg(F.sum("n")).first()[0] or 0
    blocks = int(size // BLOCK_CHARS) + 1
    tokens = docs.select(F.col(id_col).alias("id"), plain_words(F.col(text_col)).alias("words"))
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "words"), F.lit(blocks)) == block)
        index = Items([(r["item"], r["words"]) for r in rows.where(F.size("words") >= shortest).collect()], shortest)

        def search(batches: Iterator[pa.RecordBatch], index: Items = index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = batch.column("id")
                leaks = list(index.leaks(batch.column("words"), coverage))
                columns = list(zip(*leaks)) if leaks else [[]] * 5
                yield pa.record_batch([ids.take(pa.array(columns[0], pa.int64())).cast(pa.int64()),
                                       pa.array(columns[1], pa.string()), pa.array(columns[2], pa.float64()),
                                       pa.array(columns[3], pa.int32()), pa.array(columns[4], pa.int32())],
                                      names=["id", "item", "coverage", "n_tiles", "n_words"])

        part = tokens.mapInArrow(search, SCHEMA)
        found = part if found is None else found.unionByName(part)
    return found.withColumnsRenamed({"id": id_col, "item": item_col})


def without_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item; see :func:`benchmark_leaks`.

    Documents without an id can't be named by a leak and stay. The leaks' ids are written first:
    where they are few, they go to the documents and no text has to move.
    """
    found = benchmark_leaks(docs, benchmark, id_col=id_col, **options)
    leaks = stored(found.select(F.col(id_col).alias("_leak_id")).distinct(), "leaks")
    return docs.join(leaks, docs[id_col] == leaks["_leak_id"], "left_anti")
