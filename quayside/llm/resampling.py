"""Importance resampling: draw the documents that look most like a target collection.

Every run of words falls into one of a fixed number of buckets. A bucket's gain says how much
more often the target texts use it than the corpus does, and a document's weight is the mean
gain of its word runs. Random noise with a Gumbel distribution is added to the weight, so that
taking the highest scores draws without replacement in proportion to the importance.

The draw has an exact size without sorting the corpus: counts over the stored scores close in on
the lowest score drawn, and further counts on the largest document id drawn with just that score.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.storage import stored
from quayside.operators.ranking import GROUP_SIZE, RANK, rank_within_groups

SCALE = 1000          # scores are whole thousandths
PIECE_BYTES = 1 << 20  # bytes of a text whose words are held at a time
KNOWN_WORDS = 1 << 18  # buckets remembered by a task
PROBES = 15           # cutoffs tried by one counting job

# ASCII letters in lower case, other ASCII characters but digits as a space; the rest is kept.
_FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 or 48 <= b <= 57 else 32
                for b in range(256))


class _Buckets(dict):
    """Bucket of a word run, remembered while there is room."""

    def __init__(self, n: int):
        super().__init__()
        self.n = n

    def __missing__(self, feature: bytes) -> int:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        bucket = self[feature] = zlib.crc32(feature) % self.n
        return bucket


def _pieces(text: str | None, overlap: int) -> Iterator[tuple[list[bytes], int]]:
    """Words of a text, a bounded piece at a time, with how many of them the last piece had too."""
    folded = (text or "").encode("utf-8", "replace").translate(_FOLDED)
    start, before = 0, []
    while start < len(folded):
        end = folded.find(b" ", start + PIECE_BYTES)
        end = len(folded) if end < 0 else end
        words = before + folded[start:end].split()
        yield words, len(before)
        before = words[-overlap:] if overlap else []
        start = end


def _features(text: str | None, longest: int, buckets: _Buckets) -> Iterator[tuple[np.ndarray, int]]:
    """Buckets of all runs of 1 to ``longest`` words, and the number of words, piece by piece."""
    for words, known in _pieces(text, longest - 1):
        found = [buckets[w] for w in words[known:]]
        for size in range(2, longest + 1):
            first = max(0, known - size + 1)
            found += [buckets[b" ".join(words[i:i + size])] for i in range(first, len(words) - size + 1)]
        yield np.array(found, np.int64), len(words) - known


def bucket_counts(texts: DataFrame, text_col: str, longest: int, n_buckets: int) -> np.ndarray:
    """Word runs of all texts in each bucket; every task sends one row of counts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets, total = _Buckets(n_buckets), np.zeros(n_buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                for found, _ in _features(text.as_py(), longest, buckets):
                    total += np.bincount(found, minlength=n_buckets)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    per_task = texts.select(F.col(text_col).alias("text")).mapInArrow(count, "bucket bigint, n bigint")
    counts = np.zeros(n_buckets, np.int64)
    for row in per_task.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of the smoothed bucket shares of target and corpus, in thousandths, rounded down."""
    n, s_all, t_all = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([math.floor(SCALE * math.log((t + 1.0) * (s_all + n) / ((s + 1.0) * (t_all + n))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def noise(id_col: str, seed: int) -> Column:
    """Gumbel noise in thousandths, rounded down, fixed by the seed and the document id."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")))
    draw = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-SCALE * F.log(-F.log(draw))).cast("long")


def lowest_enough(rows: DataFrame, value: Column, wanted: int) -> int | None:
    """The smallest v with at least ``wanted`` rows of ``value`` <= v, by repeated exact counts.

    Each job counts the rows up to several cutoffs, which narrows the range by that factor.
    Null when fewer rows than ``wanted`` have a value.
    """
    keyed = rows.select(value.alias("v"))
    low, high, n = keyed.agg(F.min("v"), F.max("v"), F.count("v")).first()
    if n < wanted or not n:
        return None
    while low < high:
        probes = sorted({low + (high - low) * i // (PROBES + 1) for i in range(1, PROBES + 1)} | {low})
        counts = keyed.agg(*[F.count_if(F.col("v") <= F.lit(p)) for p in probes]).first()
        enough = [p for p, c in zip(probes, counts) if c >= wanted]
        short = [p for p, c in zip(probes, counts) if c < wanted]
        low, high = max([low] + [p + 1 for p in short]), min([high] + enough)
    return low


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, seed: int = 2024,
             longest: int = 1, n_buckets: int = 10_000, id_col: str = "doc_id", text_col: str = "text",
             target_text_col: str = "text") -> DataFrame:
    """(id, n_features, weight, score, rank) of every document; rank is null where it isn't drawn.

    ``percent`` of the documents with ``min_words`` words or more are drawn, the highest scores
    first, ties to the smaller id. Null and empty texts have no word and weight 0. Repeated rows
    are scored and drawn each for itself; rows without an id share one draw of noise and come
    last among ties. Other columns of ``docs`` are left out: :func:`drawn` brings them back.
    """
    gains = bucket_gains(bucket_counts(docs, text_col, longest, n_buckets),
                         bucket_counts(target, target_text_col, longest, n_buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets = _Buckets(n_buckets)
        for batch in batches:
            rows = np.zeros((batch.num_rows, 3), np.int64)
            for row, text in zip(rows, batch.column("text")):
                for found, words in _features(text.as_py(), longest, buckets):
                    row += len(found), gains[found].sum(), words
            n, gain, words = rows.T
            yield pa.record_batch([batch.column("id"), pa.array(n), pa.array(gain // np.maximum(n, 1)), pa.array(words)],
                                  names=["id", "n_features", "weight", "n_words"])

    weighed = (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
               .mapInArrow(weigh, "id bigint, n_features bigint, weight bigint, n_words bigint"))
    scored = stored(weighed.withColumn("score", F.col("weight") + noise("id", seed)), "resample-scores")

    able = scored.where(F.col("n_words") >= min_words)
    wanted = percent * able.count() // 100
    chosen, rest = F.lit(False), scored
    if wanted:
        lowest = -lowest_enough(able, -F.col("score"), wanted)
        tied = able.where(F.col("score") == lowest)
        last = lowest_enough(tied, F.col("id"), wanted - able.where(F.col("score") > lowest).count())
        within = F.lit(True) if last is None else F.coalesce(F.col("id") <= last, F.lit(False))
        chosen = (F.col("n_words") >= min_words) & ((F.col("score") > lowest) | ((F.col("score") == lowest) & within))
        rest = scored.where(~chosen)
    columns = [F.col("id").alias(id_col), "n_features", "weight", "score"]
    order = [F.col("score").desc(), F.col("id").asc_nulls_last()]
    ranked = rank_within_groups(scored.where(chosen), [], order).drop(GROUP_SIZE)
    # Copies of the last row drawn pass the cutoff together; the rank keeps the size exact.
    rank = F.when(F.col(RANK) <= wanted, F.col(RANK)).cast("long").alias("rank")
    return ranked.select(*columns, rank).unionByName(rest.select(*columns, F.lit(None).cast("long").alias("rank")))


def drawn(docs: DataFrame, resampled: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs``, all columns included, whose id was drawn by :func:`resample`."""
    ids = resampled.where(F.col("rank").isNotNull()).select(F.col(id_col).alias("_drawn_id"))
    return docs.join(ids, F.col(f"`{id_col}`").eqNullSafe(F.col("_drawn_id")), "left_semi")
