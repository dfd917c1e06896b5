"""Log-probability of texts under language models trained on the corpus itself.

Two scores per text. The base score takes every word's probability from its count in the
training documents. The model is a log-bilinear network that predicts the next word from the
vectors of the two words before it. Frequent words have vectors of their own, and the
vocabulary grows with the corpus; rare words share the vectors of a class (by their ending),
and counts give the word within it. Words are grouped by frequency: the network predicts the
group and then the word in it, so a probability is normalised over the whole vocabulary at
the cost of its root. Training is noise-contrastive, on all training tokens, in the tasks
that hold them; the tasks' networks are averaged after each round.

Word counts are too many for one machine, so texts are encoded in blocks with a vocabulary
each. A block's words meet their corpus-wide counts in one shuffle and come back to it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.storage import stored
from quayside.session import arrow_batch_bytes, written_meanwhile

CLASSES = 64
END = CLASSES - 1  # class of the end of a text; also stands before its first word
SMOOTHING = 0.1
# Texts of a block, and their bytes. A task holds one block at a time, however long the texts are.
BLOCK_DOCS, BLOCK_BYTES = 4000, 16 << 20
# Words with vectors of their own: those seen this often, up to this many times the root of all tokens.
FREQUENT, VOCABULARY = 10, 4
# Every token is learnt from once, or more often in a small corpus, until so many are drawn.
LEAST_DRAWS = 1_500_000
ROUNDS = 3
BLOCKS = ("block bigint, ids array<bigint>, held_out array<boolean>, lengths array<int>, low binary, high binary, "
          "words array<bigint>, counts array<bigint>, classes array<int>")


def word_classes(vocabulary: pa.Array) -> np.ndarray:
    """Class of each word by its last two characters; the last class is left to the end token."""
    endings = pc.utf8_slice_codeunits(vocabulary, -2, None).dictionary_encode()
    each = np.array([zlib.crc32(e.encode()) % END for e in endings.dictionary.to_pylist()], np.uint8)
    return each[endings.indices.to_numpy()] if len(each) else each


def _before(units: np.ndarray, ends: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The units two back and one back of each token; texts don't see each other."""
    one, two = np.r_[end, units[:-1]], np.r_[end, end, units[:-2]][:len(units)]
    starts = np.r_[0, ends[:-1] + 1]
    one[starts] = two[starts] = end
    two[starts[starts < ends] + 1] = end
    return two, one


def _tokens(row: dict) -> np.ndarray:
    return np.frombuffer(row["low"], np.uint16) + (np.frombuffer(row["high"], np.uint16).astype(np.int64) << 16)


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    """The blocks of a batch, their lists as numpy arrays; ids stay in Arrow, since some may be null."""
    for at in range(batch.num_rows):
        row = {name: batch.column(name)[at] for name in batch.schema.names}
        yield {name: value.as_py() if not isinstance(value, pa.ListScalar) else value.values if name == "ids"
               else value.values.to_numpy(zero_copy_only=False) for name, value in row.items()}


def _split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts in a row, A-Z lower-cased, and how many each text has."""
    plain = pc.ascii_trim_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    found = pc.ascii_split_whitespace(plain)
    # A text without words is split into one empty string.
    filled = pc.not_equal(plain, "")
    sizes = np.where(filled, found.value_lengths(), 0)
    return (found if sizes.all() else found.filter(filled)).flatten(), sizes


def text_blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of at most ``BLOCK_DOCS`` texts with ``BLOCK_BYTES`` together; a longer text has its own."""
    ends, at = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy().astype(np.int64)), 0
    most = -(-batch.num_rows // max(1, -(-batch.num_rows // BLOCK_DOCS)))  # as many blocks, but even ones
    while at < batch.num_rows:
        full = int(np.searchsorted(ends, (ends[at - 1] if at else 0) + BLOCK_BYTES, "right"))
        size = min(most, max(1, full - at))
        yield batch.slice(at, size)
        at += size


def text_runs(lengths: np.ndarray, at_once: int = 1 << 18) -> Iterator[tuple[int, int]]:
    """(first, end) of runs of texts that have at most ``at_once`` tokens besides their longest text."""
    cuts = np.flatnonzero(np.diff(np.cumsum(lengths, dtype=np.int64) // at_once)) + 1
    return zip([0, *cuts.tolist()], [*cuts.tolist(), len(lengths)])


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = 0
    for batch in batches:
        for part in text_blocks(batch):
            spoken, sizes = _split(part.column("text"))
            coded = pc.dictionary_encode(spoken)
            known = len(coded.dictionary)
            # The end of each text is a token too, with the number after the last word's.
            tokens = np.insert(coded.indices.to_numpy(), np.cumsum(sizes), known)
            del spoken
            lengths = sizes + 1
            learn = np.repeat(~part.column("held_out").to_numpy(zero_copy_only=False), lengths)
            hashes = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False).astype(object), categorize=False)
            classes = np.r_[word_classes(coded.dictionary), END].astype(np.uint8)
            row = {"block": (TaskContext.get().partitionId() << 32) + number, "ids": part.column("id"),
                   "held_out": part.column("held_out"), "lengths": lengths.astype(np.int32),
                   "low": tokens.astype(np.uint16).tobytes(), "high": (tokens >> 16).astype(np.uint16).tobytes(),
                   "words": np.r_[hashes.astype(np.uint64).view(np.int64), 0],
                   "counts": np.bincount(tokens[learn], minlength=known + 1), "classes": classes}
            number += 1
            kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int32()), pa.binary(),
                     pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int32())]
            yield pa.RecordBatch.from_arrays(
                [pa.array([v.to_pylist() if isinstance(v, pa.Array) else v], k) for v, k in zip(row.values(), kinds)],
                names=list(row))


def _summed(rows: np.ndarray, values: np.ndarray, like: np.ndarray) -> np.ndarray:
    """``values`` added up by row, in the shape of ``like``."""
    size = values.shape[1]
    at = (rows[:, None] * size + np.arange(size)).reshape(-1)
    return np.bincount(at, values.reshape(-1), like.size).reshape(like.shape)


class LogBilinear:
    """Scores unit c after units a, b by (near * r[b] + far * r[a]) . q[c] + bias[c], and its group likewise.

    Units are the rare words' classes (the end among them) and the words in ``words``, which are
    hashes; ``counts`` are those of the classes and then of the words.
    """

    def __init__(self, words: np.ndarray, counts: np.ndarray, size: int = 16, seed: int = 5) -> None:
        counts = counts + SMOOTHING
        by_count = np.argsort(-counts, kind="stable")
        self.place = np.argsort(by_count)  # units are numbered by falling frequency
        self.order = np.argsort(words)
        self.words, self.end = words[self.order], int(self.place[END])
        share = counts[by_count] / counts.sum()
        mass = np.cumsum(np.sqrt(share))
        group = np.unique((mass / mass[-1] * np.ceil(np.sqrt(len(share))) * 0.999999).astype(int), return_inverse=True)[1]
        self.group, self.bounds = group, np.searchsorted(group, np.arange(group[-1] + 2))
        self.group_share = np.bincount(group, share)
        self.share = share / self.group_share[group]
        rng = np.random.default_rng(seed)
        vectors = lambda n: rng.normal(0, 0.1, (n, size)).astype(np.float32)
        self.params = {"r": vectors(len(share)), "q": vectors(len(share)), "bias": np.log(self.share).astype(np.float32),
                       "group_q": vectors(group[-1] + 1), "group_bias": np.log(self.group_share).astype(np.float32),
                       "near": np.ones(size, np.float32), "far": np.ones(size, np.float32)}

    def units(self, words: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Unit of each word, and whether it is the word's own."""
        if not len(self.words):
            return self.place[classes], np.zeros(len(words), bool)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        own = (self.words[at] == words) & (classes != END)
        return self.place[np.where(own, CLASSES + self.order[at], classes)], own

    def _by_group(self, units: np.ndarray):
        """(tokens, first unit, end of units) of each group of several units."""
        order = np.argsort(self.group[units], kind="stable")
        cuts = np.searchsorted(self.group[units][order], np.arange(len(self.bounds)))
        for g in np.flatnonzero((np.diff(cuts) > 0) & (np.diff(self.bounds) > 1)):
            yield order[cuts[g]:cuts[g + 1]], self.bounds[g], self.bounds[g + 1]

    def fit(self, two: np.ndarray, one: np.ndarray, units: np.ndarray, rng: np.random.Generator, seen: dict,
            noise: int = 16, rate: float = 0.05) -> None:
        """One pass of noise-contrastive estimation: tell the true group, and the true unit in
        it, from others drawn by frequency. Steps are scaled as in AdaGrad, by ``seen``."""
        p, batch, groups = self.params, 64 * len(self.group_share), len(self.group_share)
        several, edges = np.diff(self.bounds) > 1, np.cumsum(self.share)
        group_edges = np.cumsum(self.group_share)
        shift = {k: p[k] - np.log(noise * share).astype(np.float32) for k, share in
                 (("group_bias", self.group_share), ("bias", self.share))}
        odds = lambda scores: 1 / (1 + np.exp(-np.clip(scores, -30, 30, out=scores), out=scores))
        order = rng.permutation(len(units))
        for at in range(0, len(order), batch):
            pick = order[at:at + batch]
            # Tokens of one group stand together, and share the noise drawn for it.
            pick = pick[np.argsort(self.group[units[pick]].astype(np.uint16), kind="stable")]
            a, b, c = two[pick], one[pick], units[pick]
            g, n = self.group[c], np.float32(len(pick))
            context = p["near"] * p["r"][b] + p["far"] * p["r"][a]
            grad = {k: np.zeros_like(v) for k, v in p.items()}

            others = np.searchsorted(group_edges, rng.random(noise) * group_edges[-1]).clip(max=groups - 1)
            q = p["group_q"]
            right = (odds(np.einsum("nd,nd->n", context, q[g]) + shift["group_bias"][g]) - 1) / n
            wrong = odds(context @ q[others].T + shift["group_bias"][others]) / n
            back = right[:, None] * q[g] + wrong @ q[others]
            grad["group_q"] += _summed(g, right[:, None] * context, q) + _summed(others, wrong.T @ context, q)
            grad["group_bias"] += np.bincount(g, right, groups) + np.bincount(others, wrong.sum(axis=0), groups)

            rows = np.flatnonzero(several[g])
            if len(rows):
                h, c, g, q = context[rows], c[rows], g[rows], p["q"]
                starts = np.flatnonzero(np.r_[True, g[1:] != g[:-1]])
                own, which = g[starts], np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(g)]))
                drawn = np.searchsorted(edges, own[:, None] + rng.random((len(own), noise)))
                drawn = np.clip(drawn, self.bounds[own][:, None], self.bounds[own + 1][:, None] - 1)
                right = (odds(np.einsum("nd,nd->n", h, q[c]) + shift["bias"][c]) - 1) / n
                cuts, other_q = [*starts.tolist(), len(g)], q[drawn]
                wrong, pull, pulled = np.empty((len(g), noise), np.float32), np.empty_like(h), np.empty_like(other_q)
                for low, high, near_q in zip(cuts, cuts[1:], other_q):
                    np.matmul(h[low:high], near_q.T, out=wrong[low:high])
                wrong = odds(wrong + shift["bias"][drawn][which]) / n
                for i, (low, high) in enumerate(zip(cuts, cuts[1:])):
                    np.matmul(wrong[low:high], other_q[i], out=pull[low:high])
                    np.matmul(wrong[low:high].T, h[low:high], out=pulled[i])
                back[rows] += right[:, None] * q[c] + pull
                grad["q"] += _summed(np.r_[c, drawn.reshape(-1)], np.concatenate([right[:, None] * h, pulled.reshape(-1, h.shape[1])]), q)
                grad["bias"] += np.bincount(np.r_[c, drawn.reshape(-1)], np.r_[right, np.add.reduceat(wrong, starts, axis=0).reshape(-1)], len(q))
            grad["r"] += _summed(np.r_[a, b], np.concatenate([back * p["far"], back * p["near"]]), p["r"])
            grad["near"], grad["far"] = (back * p["r"][b]).sum(axis=0), (back * p["r"][a]).sum(axis=0)
            for k, slope in grad.items():
                seen[k] += slope * slope
                step = rate * slope / np.sqrt(seen[k])
                p[k] -= step
                if k in shift:
                    shift[k] -= step

    def log10(self, two: np.ndarray, one: np.ndarray, units: np.ndarray, at_once: int = 1 << 18) -> np.ndarray:
        """log10 probability of each unit after the two before it, normalised over all units."""
        pieces = [self._log10(two[at:at + at_once], one[at:at + at_once], units[at:at + at_once])
                  for at in range(0, len(units), at_once)]
        return np.concatenate(pieces) if pieces else np.zeros(0)

    def _log10(self, two: np.ndarray, one: np.ndarray, units: np.ndarray, at_once: int = 1 << 17) -> np.ndarray:
        p = self.params

        def log_total(h: np.ndarray, q: np.ndarray, bias: np.ndarray) -> np.ndarray:
            """Log of the summed exponentials of the scores of all ``q``, a block of rows at a time."""
            total, size = np.empty(len(h), np.float32), max(1, at_once // len(q))
            longest = lambda vectors: float(np.sqrt(np.einsum("nd,nd->n", vectors, vectors).max()))
            tame = longest(h) * longest(q) + float(np.abs(bias).max()) < 60  # no score leaves the range of numbers
            for at in range(0, len(h), size):
                scores = h[at:at + size] @ q.T
                scores += bias
                highest = 0 if tame else scores.max(axis=1, keepdims=True)
                if not tame:
                    scores -= highest
                total[at:at + size] = np.log(np.exp(scores, out=scores) @ np.ones(len(q), np.float32)) + np.reshape(highest, -1)
            return total

        # The groups' probabilities depend on the context alone, and many tokens share theirs.
        contexts, which = np.unique(two * len(p["r"]) + one, return_inverse=True)
        vectors = p["near"] * p["r"][contexts % len(p["r"])] + p["far"] * p["r"][contexts // len(p["r"])]
        g = self.group[units]
        found = (np.einsum("nd,nd->n", vectors[which], p["group_q"][g]) + p["group_bias"][g]).astype(np.float64)
        found -= log_total(vectors, p["group_q"], p["group_bias"])[which]
        for rows, low, high in self._by_group(units):
            seen, at = np.unique(which[rows], return_inverse=True)
            c, q, bias = units[rows] - low, p["q"][low:high], p["bias"][low:high]
            found[rows] += np.einsum("nd,nd->n", vectors[which[rows]], q[c]) + bias[c] - log_total(vectors[seen], q, bias)[at]
        return found / np.log(10)


def _train(blocks: DataFrame, model: LogBilinear, learnt: int) -> None:
    """Fits ``model`` to all training tokens; each round takes its share of every block's texts."""
    passes = max(1, -(-LEAST_DRAWS // max(learnt, 1))) if learnt else 0
    passes = min(passes, 100)
    for turn in range(ROUNDS if passes else 0):
        def learn(batches: Iterator[pa.RecordBatch], turn: int = turn) -> Iterator[pa.RecordBatch]:
            rng, drawn = np.random.default_rng([turn, TaskContext.get().partitionId()]), 0
            seen = {k: np.full_like(v, 1e-6) for k, v in model.params.items()}
            for batch in batches:
                for row in _rows(batch):
                    lengths = row["lengths"]
                    units = model.units(row["words"], row["classes"])[0][_tokens(row)]
                    two, one = _before(units, np.cumsum(lengths) - 1, model.end)
                    mine = np.repeat(~row["held_out"] & (np.arange(len(lengths)) % ROUNDS == turn), lengths)
                    for _ in range(passes):
                        model.fit(two[mine], one[mine], units[mine], rng, seen)
                    drawn += int(mine.sum())
            if drawn:
                yield pa.record_batch({"drawn": pa.array([drawn], pa.int64()),
                                       **{k: pa.array([v.tobytes()], pa.binary()) for k, v in model.params.items()}})

        kinds = ", ".join(["drawn bigint", *[f"{k} binary" for k in model.params]])
        total, sums = 0, {k: np.zeros(v.shape) for k, v in model.params.items()}
        with written_meanwhile(blocks.mapInArrow(learn, kinds), "networks") as networks:
            for row in networks.toLocalIterator():
                total += row["drawn"]
                for k, v in sums.items():
                    v += row["drawn"] * np.frombuffer(row[k], np.float32).reshape(v.shape)
        if total:
            model.params = {k: (v / total).astype(np.float32) for k, v in sums.items()}


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, held_out, n_tokens, n_known, train_tokens, base_score, score): one row per document.

    Rows where ``held_out`` is true (or null) are scored but not learnt from. Tokens are the
    words of the text with A-Z lower-cased and one end; a null text has the end alone.
    ``base_score`` and ``score`` are log10 probabilities of the whole text, ``n_known`` its
    tokens that occur in training documents. Repeated rows stay repeated.
    """
    blocks = stored(docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(held_out, F.lit(True)).alias("held_out"),
                                F.col(text_col).cast("string").alias("text")).mapInArrow(_encode, BLOCKS), "blocks")

    # Each word's corpus-wide count, at its place in each block's vocabulary; one of the rows
    # of a word stands for it when distinct words are counted.
    word = Window.partitionBy("word")
    here = F.struct("block", "place")
    spread = (blocks.select("block", F.posexplode(F.arrays_zip("words", "counts", "classes")).alias("place", "w"))
              .select("block", "place", F.col("w.words").alias("word"), F.col("w.counts").alias("n"),
                      F.col("w.classes").alias("class")))
    counted = spread.select("block", "place", "word", "class", F.sum("n").over(word).alias("total"),
                            (F.min(here).over(word) == here).alias("once"))
    counted = stored(counted.withColumn("word", F.when(F.col("once") & (F.col("total") >= FREQUENT), F.col("word"))), "word-counts")
    sums = np.zeros((CLASSES, 2))
    for row in (counted.where("once and total > 0").groupBy("class")
                .agg(F.sum("total").alias("n"), F.count(F.lit(1)).alias("distinct")).collect()):
        sums[row["class"]] = row["n"], row["distinct"]
    learnt, distinct = sums.sum(axis=0)
    overall = np.log10(learnt + SMOOTHING * (distinct + 1))
    frequent = (counted.where((F.col("class") != END) & F.col("once") & (F.col("total") >= FREQUENT))
                .orderBy(F.desc("total"), "word").limit(int(VOCABULARY * learnt ** 0.5) + 1).select("word", "class", "total").collect())
    own_words, own_classes, own_totals = (np.array([r[k] for r in frequent], np.int64) for k in ("word", "class", "total"))
    rare = sums - np.stack([np.bincount(own_classes, own_totals, CLASSES), np.bincount(own_classes, minlength=CLASSES)], axis=1)
    in_class = np.log10(rare[:, 0] + SMOOTHING * (rare[:, 1] + 1))
    network = LogBilinear(own_words, np.r_[rare[:, 0], own_totals])
    with arrow_batch_bytes(docs.sparkSession, BLOCK_BYTES):
        _train(blocks.select("held_out", "lengths", "low", "high", "words", "classes"), network, int(learnt))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in _rows(batch):
                totals, classes = row["totals"], row["classes"]
                weight = np.log10(totals + SMOOTHING)
                units, own = network.units(row["words"], classes)
                within = np.where(own | (classes == END), 0, weight - in_class[classes])
                every, places = _tokens(row), np.r_[0, np.cumsum(row["lengths"], dtype=np.int64)]
                for first, end in text_runs(row["lengths"]):
                    tokens, lengths = every[places[first]:places[end]], row["lengths"][first:end]
                    ends = np.cumsum(lengths) - 1
                    starts = np.r_[0, ends[:-1] + 1]
                    per_text = lambda values: np.add.reduceat(values, starts)
                    base = per_text((weight - overall)[tokens])
                    model = per_text(within[tokens] + network.log10(*_before(units[tokens], ends, network.end), units[tokens]))
                    known = per_text((totals > 0).astype(np.int64)[tokens])
                    yield pa.RecordBatch.from_arrays(
                        [row["ids"].slice(first, end - first), pa.array(row["held_out"][first:end], pa.bool_()),
                         pa.array(lengths, pa.int64()), pa.array(known), pa.array(np.full(len(ends), int(learnt))),
                         pa.array(base), pa.array(model)],
                        names=["id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    back = (counted.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("place", "total"))).alias("found"))
            .select("block", F.col("found.total").alias("totals")))
    scores = (blocks.select("block", "ids", "held_out", "lengths", "low", "high", "words", "classes").join(back, "block")
              .mapInArrow(score, "id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
                                 "base_score double, score double"))
    with arrow_batch_bytes(docs.sparkSession, BLOCK_BYTES):
        return stored(scores.withColumnRenamed("id", id_col), "scores")
