"""Near-duplicate documents by SimHash fingerprints.

Two fingerprints that differ in at most r bits have a common neighbour halfway between
them. Every fingerprint therefore emits all variants within half the radius, the variants
are shuffled, and fingerprints that meet on one are linked: no pair of documents is
compared that does not meet. Two facts keep the number of variants down. Distances of odd
length join fingerprints of different parity, so only those of even parity need to go the
longer half of the way. And of r differing bits (r odd), at least (r + 1) / 2 lie in the
same half of the word, so the longest flips stay within a half.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.components import connected_components, spanning_edges
from quayside.llm.storage import stored
from quayside.llm.text import lower_ascii, shingle_hashes, words

# Variants that one task sorts at a time, variants that one task makes, and fingerprints expanded at a time.
BUCKET_VARIANTS = 1 << 20
TASK_VARIANTS = 1 << 22
EXPANDED = 1024
_LANES = np.uint64(0x0101010101010101)


def majority_bits(hashes: np.ndarray) -> int:
    """64-bit value whose bits are 1 where over half of ``hashes`` (uint64) have a 1."""
    n = len(hashes)
    if not n:
        return 0
    # Bit k of each byte is added for 255 values at a time, eight counters in one word.
    padded = np.zeros(-(-n // 255) * 255, np.uint64)
    padded[:n] = hashes
    lanes = (padded[None, :] >> np.arange(8, dtype=np.uint64)[:, None]) & _LANES
    sums = np.ascontiguousarray(lanes.reshape(8, -1, 255).sum(axis=2, dtype=np.uint64))
    counts = sums.view(np.uint8).reshape(8, -1, 8).sum(axis=1, dtype=np.int64)  # [bit of byte, byte]
    ones = (2 * counts > n).T.reshape(-1)
    return int(np.packbits(ones, bitorder="little").view("<u8")[0])


def _majorities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes = batch.column("hashes")
        values = hashes.flatten().to_numpy().view(np.uint64)
        ends = np.cumsum(np.r_[0, hashes.value_lengths().to_numpy()])
        prints = [majority_bits(values[a:b]) for a, b in zip(ends, ends[1:])]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(np.array(prints, np.uint64).view(np.int64))],
                                         names=["id", "fingerprint"])


def simhash(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fingerprint): 64-bit SimHash, as bigint, over the word shingles of each whole text.

    A-Z are lower-cased. A null text or one without words has fingerprint zero.
    """
    hashes = shingle_hashes(words(lower_ascii(F.col(text_col))), shingle)
    return (docs.select(F.col(id_col).cast("long").alias("id"), hashes.alias("hashes"))
            .mapInArrow(_majorities, "id bigint, fingerprint bigint"))


def flips(radius: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Masks to flip, how many bits each flips, and how many masks odd fingerprints use."""
    far, near = (radius + 1) // 2, radius // 2
    masks, sizes = [], []
    for n in range(far + 1):
        for bits in combinations(range(64), n):
            if n == far > near and n > 1 and bits[0] // 32 != bits[-1] // 32:
                continue
            masks.append(sum(1 << b for b in bits))
            sizes.append(n)
    sizes = np.array(sizes, np.int8)
    return np.array(masks, np.uint64), sizes, int((sizes <= near).sum())


def _bucket(variants: np.ndarray, bits: int) -> np.ndarray:
    mixed = variants * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(64 - bits)).astype(np.int32) if bits else np.zeros(len(variants), np.int32)


def linked_fingerprints(prints: DataFrame, radius: int) -> DataFrame:
    """Edges (a, b) between distinct fingerprints (column ``fingerprint``) within ``radius``
    bits, reduced to a spanning forest per bucket of variants: same components, fewer rows."""
    masks, sizes, near = flips(radius)
    total = prints.count() * (len(masks) + near) // 2
    bits = max(0, int(total // BUCKET_VARIANTS).bit_length())

    def expand(batches):
        for batch in batches:
            every = batch.column(0).to_numpy().view(np.uint64)
            for at in range(0, len(every), EXPANDED):
                part = every[at:at + EXPANDED]
                odd = np.bitwise_count(part) % 2 == 1
                variants, used = [], []
                for own, n in ((part[~odd], len(masks)), (part[odd], near)):
                    variants.append((own[:, None] ^ masks[None, :n]).reshape(-1))
                    used.append(np.tile(np.arange(n, dtype=np.uint16), len(own)))
                variants, used = np.concatenate(variants), np.concatenate(used)
                bucket = _bucket(variants, bits)
                order = np.argsort(bucket.astype(np.uint16) if bits <= 16 else bucket, kind="stable")
                bucket, variants, used = bucket[order], variants[order], used[order]
                starts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
                ends = np.r_[starts[1:], len(bucket)]
                yield pa.record_batch({
                    "bucket": pa.array(bucket[starts], pa.int32()),
                    "variants": pa.array([variants[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
                    "used": pa.array([used[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())})

    def meet(table: pa.Table) -> pa.Table:
        variants = np.concatenate([np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("variants")])
        used = np.concatenate([np.frombuffer(x.as_buffer(), np.uint16) for x in table.column("used")])
        order = np.argsort(variants)
        same = np.diff(variants[order]) == 0
        shared = np.r_[same, False] | np.r_[False, same]
        order = order[shared]
        variants, used = variants[order], used[order]
        own, flipped = variants ^ masks[used], sizes[used]
        # The member nearest to the variant comes first in its group; the others hang on it.
        order = np.lexsort((own, flipped, variants))
        variants, own = variants[order], own[order]
        first = np.flatnonzero(np.r_[True, variants[1:] != variants[:-1]]) if len(variants) else np.zeros(0, int)
        hub = np.repeat(own[first], np.diff(np.r_[first, len(variants)]))
        near_enough = (np.bitwise_count(own ^ hub) <= radius) & (own != hub)
        a, b = spanning_edges(own[near_enough], hub[near_enough])
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    # Fingerprints are small and their variants are not, so tasks are counted by the variants.
    spread = prints.select("fingerprint").repartition(int(total // TASK_VARIANTS) + 1, "fingerprint")
    return (spread.mapInArrow(expand, "bucket int, variants binary, used binary")
            .groupBy("bucket").applyInArrow(meet, "a bigint, b bigint"))


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fingerprint bigint, component_id): one row per document with its group.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the smallest id that links lead to, the document's own included.
    Texts that are null or have no words share fingerprint zero and are linked like any
    others. Repeated rows stay repeated. A row without an id gets a fingerprint and the
    smallest id of its group, null if none of the group has one. Other columns are ignored.

    Copies are folded into one row per fingerprint before variants are made, so a group of
    any size costs as much as one document.
    """
    prints = stored(simhash(docs, shingle, id_col, text_col), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("low"))
    groups = connected_components(linked_fingerprints(distinct, max_bits))
    rooted = stored(distinct.join(groups, distinct["fingerprint"] == groups["node"], "left")
                    .select("fingerprint", "low", F.coalesce("component", "fingerprint").alias("root")), "groups")
    lowest = rooted.groupBy("root").agg(F.min("low").alias("component_id"))
    named = rooted.join(lowest, "root").select(F.col("fingerprint").alias("print"), "component_id")
    return (prints.join(named, prints["fingerprint"] == named["print"])
            .select(F.col("id").alias(id_col), "fingerprint", "component_id"))


def one_per_group(docs: DataFrame, shingle: int = 3, max_bits: int = 3,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of every near-duplicate group, the one of smallest id.

    Rows that repeat that id count as one document. Groups without any id keep one row
    per fingerprint.
    """
    found = near_duplicates(docs, shingle, max_bits, id_col, text_col)
    keep = (found.where(F.col(id_col) == F.col("component_id")).select(F.col(id_col).alias("_kept_id")).distinct())
    kept = docs.join(keep, docs[id_col] == keep["_kept_id"], "left_semi").dropDuplicates([id_col])
    nameless = docs.where(F.col(id_col).isNull())
    return kept.unionByName(nameless.dropDuplicates([text_col]))
