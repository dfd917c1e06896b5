"""Removing long strings that occur more than once in the corpus.

Every window of ``length`` bytes is named by its leader, the piece of it with the smallest
hash. Equal windows have equal leaders, so only windows that follow one leader can be equal.
Neighbouring windows mostly share their leader and travel together as one stretch of text.
A stretch whose leader is unique holds no repeat; one that occurs again as a whole is a
repeat throughout. What is left are stretches that share a leader but differ, near copies
and the ends of copied passages: their suffixes are sorted, and common prefixes of
neighbours tell which windows repeat.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.decontamination import window_hashes
from quayside.llm.storage import stored
from quayside.llm.suffixes import common_prefixes, suffix_array

PIECE = 128
# Bytes of text whose suffixes one task sorts at a time, and the stretches that may share a
# leader there. A leader with more of them is split into single windows, which are equal if
# their hashes are.
SHARD_BYTES = 250_000
SHARED_STRETCHES = 4000
SEPARATOR = 1
STRETCHES = "id bigint, version bigint, first int, windows int, times int, leader bigint, digest binary"


def _smallest(values: np.ndarray, span: int) -> np.ndarray:
    """Minimum of every ``span`` neighbouring values."""
    size, low = 1, values
    while size * 2 <= span:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    rest = span - size
    return np.minimum(low[:len(low) - rest], low[rest:]) if rest else low


def stretches(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first window, number of windows, leader's hash) of the stretches of one text."""
    hashes = window_hashes(data, PIECE)
    # The hash decides; of equal pieces in a window, the first one leads.
    mixed = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (mixed >> np.uint64(32) << np.uint64(32)) | np.arange(len(hashes), dtype=np.uint64)
    leader = (_smallest(keys, length - PIECE + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.r_[True, leader[1:] != leader[:-1]])
    return first, np.diff(np.r_[first, len(leader)]), hashes[leader[first]].view(np.int64)


def repeated_windows(texts: list[bytes], length: int) -> list[np.ndarray]:
    """For each text, which of its windows of ``length`` bytes occur again among the texts."""
    data = b"".join(t + b"\0" for t in texts)
    s = np.frombuffer(data, np.uint8).astype(np.int64) + 2
    edges = np.cumsum([0, *(len(t) + 1 for t in texts)])
    s[edges[1:] - 1] = SEPARATOR
    s = np.r_[s, 0]
    shared, before = common_prefixes(s, suffix_array(s))
    found = np.zeros(len(s), bool)
    long = shared >= length
    found[long] = found[before[long]] = True
    return [found[a:max(a, b - length)] for a, b in zip(edges, edges[1:])]


def _runs(flags: np.ndarray) -> list[dict[str, int]]:
    edges = np.flatnonzero(np.diff(np.r_[False, flags, False]))
    return [{"start": int(a), "end": int(b)} for a, b in zip(edges[::2], edges[1::2])]


RUNS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


SALTS = 64


def _dealt(rows: DataFrame, apart: list[str]) -> DataFrame:
    """``rows`` with a part number, 0 to SALTS - 1, by a hash of ``apart``.

    Joined by key and part, the rows of a key that a large part of all rows has are no single
    task's burden.
    """
    return rows.withColumn("_part", F.pmod(F.xxhash64(*apart), F.lit(SALTS)).cast("int"))


def _counted(dealt: DataFrame, keys: list[str], count: str, *more: Column, each: str = "1") -> DataFrame:
    """Rows per key (or the sum of ``each``), and in the bits of ``<count>_parts`` the parts that a key has rows in."""
    return dealt.groupBy(*keys).agg(F.sum(F.expr(each)).cast("long").alias(count),
                                    F.bit_or(F.expr("shiftleft(1L, _part)")).alias(f"{count}_parts"), *more)


def _per_part(counts: DataFrame, count: str) -> DataFrame:
    """The keys that several rows have, once for each of their parts."""
    every = F.sequence(F.lit(0), F.lit(SALTS - 1))
    own = F.filter(every, lambda part: F.getbit(f"{count}_parts", part) == 1)
    return counts.where(F.col(count) > 1).withColumn("_part", F.explode(own)).drop(f"{count}_parts")


def repeated_spans(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, version, spans): for each text with repeats, the maximal runs of bytes covered by a
    string of ``length`` bytes that also starts elsewhere, in any text or in the same one.

    ``version`` is a hash of the text and tells rows of one id apart; rows equal in both have
    equal spans, each being a repeat of the other. ``length`` must be over twice PIECE.
    """
    rows = docs.where(F.octet_length(text_col) >= length).select(
        F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("version"), F.col(text_col).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, versions, texts = batch.columns
            found, digests = [], []
            for text in texts:
                data = text.as_py().encode()
                first, windows, leader = stretches(np.frombuffer(data, np.uint8), length)
                own = [hashlib.blake2b(data[a:a + n + length - 1], digest_size=16).digest()
                       for a, n in zip(first.tolist(), windows.tolist())]
                # One character or pattern over and over gives equal stretches in a row: one row.
                new = np.array([True, *[a != b for a, b in zip(own, own[1:])]])
                at = np.flatnonzero(new)
                found.append((first[at], windows[at], np.diff(np.r_[at, len(own)]), leader[at]))
                digests += [own[i] for i in at]
            if found:
                row = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
                first, windows, times, leader = (np.concatenate(c) for c in zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(row)), versions.take(pa.array(row)), pa.array(first, pa.int32()),
                     pa.array(windows, pa.int32()), pa.array(times, pa.int32()), pa.array(leader), pa.array(digests, pa.binary())],
                    names=["id", "version", "first", "windows", "times", "leader", "digest"])

    every = _dealt(stored(rows.mapInArrow(cut, STRETCHES), "stretches"), ["id", "version", "first"])
    # One row per distinct stretch, with one place where it stands: the values of one row.
    place = ["id", "version", "first", "windows"]
    kinds = _dealt(_counted(every, ["leader", "digest"], "copies", *[F.first(c).alias(c) for c in place], each="times"), ["digest"])
    leaders = _per_part(_counted(kinds, ["leader"], "kinds"), "kinds")
    shared = stored(kinds.join(leaders, ["leader", "_part"], "left").where("copies > 1 or kinds > 1").drop("_part"), "shared")
    mixed, copied = shared.where("kinds > 1"), shared.select("leader", "digest", "copies", "copies_parts")

    # The texts of those stretches, taken out of their documents.
    # What says where they stand is written first: where it is small, no text has to move.
    places = stored(mixed.groupBy(F.col("id").alias("_i"), F.col("version").alias("_v")).agg(
        F.collect_list(F.struct("leader", "copies", "kinds", "first", "windows")).alias("cuts")), "places")
    bytes_ = F.encode("text", "UTF-8")
    texts = stored(
        rows.join(places, F.col("id").eqNullSafe(F.col("_i")) & (F.col("version") == F.col("_v")))
        .select("id", "version", bytes_.alias("data"), F.explode("cuts").alias("c"))
        .select("id", "version", "c.first", "c.leader", "c.copies", "c.kinds",
                F.substring("data", F.col("c.first") + 1, F.col("c.windows") + (length - 1)).alias("data"))
        .dropDuplicates(["id", "version", "first"]), "mixed")

    few = texts.where(F.col("kinds") <= SHARED_STRETCHES)
    size = few.agg(F.sum(F.length("data"))).first()[0] or 0
    shards = int(size // SHARD_BYTES) + 1

    # A stretch with copies helps to find repeats in others; it is one throughout itself.
    def sort_shard(table: pa.Table) -> pa.Table:
        flags = repeated_windows(table.column("data").to_pylist(), length)
        return table.select(["id", "version", "first", "copies"]).append_column("runs", pa.array([_runs(f) for f in flags], RUNS))

    at = "id bigint, version bigint, first int, copies bigint"
    sorted_ = (few.withColumn("shard", F.pmod(F.xxhash64("leader"), F.lit(shards)))
               .groupBy("shard").applyInArrow(sort_shard, f"{at}, runs array<struct<start: int, end: int>>"))

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for *known, leader, data in zip(*(c.to_pylist() for c in batch.columns)):
                hashes = window_hashes(np.frombuffer(data, np.uint8), length)
                size = len(hashes)
                numbers = [pa.array([v] * size, t) for v, t in zip(known, (pa.int64(), pa.int64(), pa.int32(), pa.int64()))]
                yield pa.RecordBatch.from_arrays(
                    [*numbers, pa.array([leader] * size, pa.int64()), pa.array(np.arange(size), pa.int32()), pa.array(hashes.view(np.int64))],
                    names=["id", "version", "first", "copies", "leader", "start", "window"])

    windows = (texts.where(F.col("kinds") > SHARED_STRETCHES).select("id", "version", "first", "copies", "leader", "data")
               .mapInArrow(single, f"{at}, leader bigint, start int, window bigint"))
    run = F.array(F.struct("start", (F.col("start") + 1).alias("end")))
    windows = _dealt(windows, ["id", "version", "first", "start"])
    again = _per_part(_counted(windows, ["leader", "window"], "times"), "times")
    split = (windows.join(again, ["leader", "window", "_part"], "left_semi")
             .select("id", "version", "first", "copies", run.alias("runs")))

    whole = F.array(F.struct(F.lit(0).alias("start"), (F.col("windows") * F.col("times")).alias("end")))
    marks = (every.join(_per_part(copied, "copies"), ["leader", "digest", "_part"], "left_semi").select("id", "version", "first", whole.alias("runs"))
             .unionByName(sorted_.unionByName(split).where((F.col("copies") == 1) & (F.size("runs") > 0)).drop("copies")))
    covered = F.transform("runs", lambda r: F.struct((r["start"] + F.col("first")).alias("start"),
                                                     (r["end"] + F.col("first") + (length - 1)).alias("end")))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            merged = []
            for parts in batch.column("parts").to_pylist():
                spans: list[dict[str, int]] = []
                for part in sorted((p["start"], p["end"]) for run in parts for p in run):
                    if spans and part[0] <= spans[-1]["end"]:
                        spans[-1]["end"] = max(spans[-1]["end"], part[1])
                    else:
                        spans.append({"start": part[0], "end": part[1]})
                merged.append(spans)
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("version"), pa.array(merged, RUNS)],
                                             names=["id", "version", "spans"])

    return (marks.groupBy("id", "version").agg(F.collect_list(covered).alias("parts"))
            .mapInArrow(merge, "id bigint, version bigint, spans array<struct<start: int, end: int>>"))


def without_spans(data: Column, spans: Column) -> Column:
    """Binary ``data`` without the given spans (ordered, apart from each other)."""
    gaps = F.transform(spans, lambda s, i: F.substring(
        data, s["end"] + 1, F.coalesce(F.get(spans, i + 1)["start"], F.length(data)) - s["end"]))
    return F.concat(F.substring(data, F.lit(1), F.coalesce(F.get(spans, F.lit(0))["start"], F.length(data))),
                    F.aggregate(gaps, F.lit(b""), lambda a, x: F.concat(a, x)))


def remove_repeats(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_bytes, spans, kept): one row per document with its UTF-8 bytes outside repeats.

    See :func:`repeated_spans`. Repeats are judged on the texts as they came in, so every copy
    is removed. A null text counts as empty. A cut may fall inside a character, so ``kept`` is
    binary.
    """
    found = stored(repeated_spans(docs, length, id_col, text_col), "repeats")
    rows = docs.select(F.col(id_col), F.coalesce(text_col, F.lit("")).alias("_text"))
    joined = rows.join(found, F.col(id_col).eqNullSafe(F.col("id")) & (F.xxhash64("_text") == F.col("version")), "left")
    none = F.array().cast("array<struct<start: int, end: int>>")
    ready = joined.select(id_col, F.encode("_text", "UTF-8").alias("_data"), F.coalesce("spans", none).alias("spans"))
    return ready.select(id_col, F.length("_data").cast("long").alias("n_bytes"), "spans",
                        without_spans(F.col("_data"), F.col("spans")).alias("kept"))
