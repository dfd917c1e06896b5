"""Language identification by a bidirectional recurrent network over bytes.

A gated recurrent network reads the UTF-8 bytes in both directions and gives every position
a probability per language; a document's probabilities are the mean over its positions. The
network is trained here, in numpy, by backpropagation through time on a bounded sample of
labelled documents, and applied to whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
# Labelled documents per language that the network is fitted to, and characters of each.
SAMPLE_DOCS = 400
SAMPLE_CHARS = 4000
# Bytes that the network reads in one go; longer texts are read in pieces of this length.
SPAN = 128
SPANS_AT_ONCE = 1024
# Documents whose bytes are laid out together.
TEXTS_AT_ONCE = 256
BLANK = 0x20


class ByteTagger:
    """The network: per direction an input table (byte to gates), a recurrent matrix and an
    output matrix. Gates are update, reset and candidate, ``size`` values each.

    Arrays have one row per value and one column per text, so every gate is one block of memory.
    """

    def __init__(self, languages: list[str], size: int = 8, seed: int = 7) -> None:
        rng = np.random.default_rng(seed)
        self.languages, self.size = languages, size
        normal = lambda *shape, scale: rng.normal(0, scale, shape).astype(np.float32)
        self.weights = {"input": normal(2, 3 * size, 256, scale=0.3), "bias": np.zeros((2, 3 * size, 1), np.float32),
                        "recurrent": normal(2, 3 * size, size, scale=size ** -0.5),
                        "output": normal(2, len(languages), size, scale=size ** -0.5),
                        "prior": np.zeros((len(languages), 1), np.float32)}

    def _step(self, x: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, ...]:
        """One time step of both directions; x [2, n] bytes, h [2, size, n]."""
        w, s = self.weights, self.size
        given = np.empty((2, 3 * s, x.shape[1]), w["input"].dtype)
        for side in (0, 1):
            np.take(w["input"][side], x[side], axis=1, out=given[side], mode="clip")
        given += w["bias"]
        past = w["recurrent"] @ h
        gates = given[:, :2 * s]
        gates += past[:, :2 * s]
        gates *= 0.5
        np.tanh(gates, out=gates)
        gates *= 0.5
        gates += 0.5
        update, reset = gates[:, :s], gates[:, s:]
        new = reset * past[:, 2 * s:]
        new += given[:, 2 * s:]
        np.tanh(new, out=new)
        after = h - new
        after *= update
        after += new
        return after, update, reset, new, past[:, 2 * s:]

    @staticmethod
    def _normalised(scores: np.ndarray) -> np.ndarray:
        """Softmax over the languages, in place; scores [length, languages, n]."""
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores

    def probabilities(self, spans: np.ndarray) -> np.ndarray:
        """[n, length, languages] for bytes [n, length]."""
        x, w = np.ascontiguousarray(spans.T, np.intp), self.weights
        length, n = x.shape
        scores = np.tile(w["prior"], (length, 1, n))
        h = np.zeros((2, self.size, n), np.float32)
        for t in range(length):
            h = self._step(x[[t, -1 - t]], h)[0]
            scores[t] += w["output"][0] @ h[0]
            scores[-1 - t] += w["output"][1] @ h[1]
        return self._normalised(scores).transpose(2, 0, 1)

    def gradients(self, spans: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy over all positions, through time."""
        x, w, s = np.ascontiguousarray(spans.T, np.intp), self.weights, self.size
        length, n = x.shape
        h, steps = np.zeros((2, s, n), np.float32), []
        scores = np.tile(w["prior"], (length, 1, n))
        for t in range(length):
            read = x[[t, -1 - t]]
            after, *gates = self._step(read, h)
            steps.append((read, h, after, *gates))
            h = after
            scores[t] += w["output"][0] @ h[0]
            scores[-1 - t] += w["output"][1] @ h[1]
        error = self._normalised(scores)
        error[:, labels, np.arange(n)] -= 1
        error /= length * n
        grad = {k: np.zeros_like(v) for k, v in w.items()}
        grad["prior"] = error.sum(axis=(0, 2))[:, None]
        back = np.zeros((2, s, n), np.float32)
        for t in reversed(range(length)):
            read, before, after, update, reset, new, past = steps[t]
            here = error[[t, -1 - t]]
            grad["output"] += here @ after.transpose(0, 2, 1)
            back = back + w["output"].transpose(0, 2, 1) @ here
            d_new = back * (1 - update) * (1 - new ** 2)
            d_update = back * (before - new) * update * (1 - update)
            d_reset = d_new * past * reset * (1 - reset)
            d_given = np.concatenate([d_update, d_reset, d_new], axis=1)
            d_past = np.concatenate([d_update, d_reset, d_new * reset], axis=1)
            grad["bias"] += d_given.sum(axis=2, keepdims=True)
            for side in (0, 1):
                np.add.at(grad["input"][side].T, read[side], d_given[side].T)
            grad["recurrent"] += d_past @ before.transpose(0, 2, 1)
            back = back * update + w["recurrent"].transpose(0, 2, 1) @ d_past
        return grad

    def fit(self, texts: list[bytes], labels: np.ndarray, rounds: int = 500, batch: int = 128,
            length: int = 48, rate: float = 0.02, seed: int = 11) -> ByteTagger:
        """Adam over random spans, as many of each language."""
        rng = np.random.default_rng(seed)
        of = [np.flatnonzero(labels == k) for k in range(len(self.languages))]
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, rounds + 1):
            wanted = rng.integers(0, len(of), batch)
            spans = np.full((batch, length), BLANK, np.uint8)
            for row, k in enumerate(wanted):
                text = texts[rng.choice(of[k])]
                start = rng.integers(0, max(1, len(text) - length + 1))
                piece = np.frombuffer(text[start:start + length], np.uint8)
                spans[row, :len(piece)] = piece
            pace = rate * min(1.0, 2 * (1 - step / (rounds + 1)))
            for k, g in self.gradients(spans, wanted).items():
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g * g
                self.weights[k] -= (pace * first[k] / (1 - 0.9 ** step)
                                    / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
        return self

    def pooled(self, texts: list[bytes]) -> np.ndarray:
        """[documents, languages]: mean probability over all bytes of each (non-empty) text."""
        lengths = np.array([len(t) for t in texts])
        spans = -(-lengths // SPAN)
        owner = np.repeat(np.arange(len(texts)), spans)
        data = np.frombuffer(b"".join(t.ljust(n * SPAN, b" ") for t, n in zip(texts, spans.tolist())), np.uint8)
        data = data.reshape(-1, SPAN)
        last = np.cumsum(spans) - 1
        real = np.full(len(data), SPAN)
        real[last] = lengths - (spans - 1) * SPAN
        total = np.zeros((len(texts), len(self.languages)))
        for at in range(0, len(data), SPANS_AT_ONCE):
            part = slice(at, at + SPANS_AT_ONCE)
            inside = np.arange(SPAN) < real[part, None]
            np.add.at(total, owner[part], np.einsum("ntk,nt->nk", self.probabilities(data[part]), inside))
        return total / lengths[:, None]


def train_tagger(docs: DataFrame, lang_col: str = "lang", id_col: str = "doc_id", text_col: str = "text",
                 sample_docs: int = SAMPLE_DOCS) -> ByteTagger | None:
    """A tagger fitted to about ``sample_docs`` documents of each language in ``lang_col``.

    The sample is drawn by a hash of id and text, so it doesn't depend on how the table is
    split. Rows without a language or text are not used; None if no row is left.
    """
    usable = docs.where(F.col(lang_col).isNotNull() & (F.length(text_col) > 0)).select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text"),
        F.pmod(F.xxhash64(id_col, F.length(text_col)), F.lit(1 << 30)).alias("draw"))
    counts = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not counts:
        return None
    languages = sorted(counts)
    shares = F.create_map(*[F.lit(x) for k in languages for x in (k, int(min(1, sample_docs / counts[k]) * (1 << 30)))])
    start = F.lit(1) + F.pmod("draw", F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(1))).cast("int")
    rows = (usable.where(F.col("draw") < shares[F.col("lang")])
            .select("lang", F.substring("text", start, F.lit(SAMPLE_CHARS)).alias("text")).collect())
    rows.sort()
    languages = sorted({r["lang"] for r in rows})
    if not languages:
        return None
    labels = np.array([languages.index(r["lang"]) for r in rows])
    return ByteTagger(languages).fit([r["text"].encode() for r in rows], labels)


def has_letter(text: Column) -> Column:
    """Whether there is anything to tell a language from; false for null."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify(docs: DataFrame, tagger: ByteTagger | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (its mean probability over the text's bytes).

    Texts that are null or have no letter get ``und`` and score 0, and so does every text if
    ``tagger`` is None. Rows keep their number; input columns of those two names are replaced.
    """
    kept = docs.drop("lang_pred", "score")
    if tagger is None:
        return kept.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    from pyspark.sql import types as T
    found = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])

    @F.arrow_udf(found)
    def tagged(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            names, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
            every = np.flatnonzero(texts.is_valid().to_numpy(zero_copy_only=False))
            for at in range(0, len(every), TEXTS_AT_ONCE):
                told = every[at:at + TEXTS_AT_ONCE]
                mean = tagger.pooled([texts[i].as_py().encode() for i in told.tolist()])
                names[told] = np.array(tagger.languages, object)[mean.argmax(axis=1)]
                scores[told] = np.minimum(mean.max(axis=1), 1.0)
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)],
                                             names=["lang_pred", "score"])

    text = F.col(text_col)
    return (kept.withColumn("_tag", tagged(F.when(has_letter(text), text)))
            .select(*[F.col(f"`{c}`") for c in kept.columns], "_tag.lang_pred", "_tag.score"))
