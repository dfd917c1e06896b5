"""Exact token counts at every prefix of a text.

A byte-pair encoding has a useful property: a row of tokens is the encoding of its text if
and only if every two neighbours are the encoding of theirs. So the last token of a prefix
is the one token that ends there and agrees with the last token of what is left before it,
and its count is one more than the count there. One pass fills a table for all prefixes;
after that, "how many tokens are the first n characters" and "how many characters fit into
n tokens" are lookups.

Encoders first split a text into chunks (words with the blank before them, numbers, signs,
white space) and never merge across. Tables are kept per chunk and joined.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from math import inf
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How byte-level encoders split a text, with white space as Unicode defines it.
CHUNK = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"""
                      r"""|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+""")
CONTRACTIONS = frozenset({"'re", "'ve", "'ll"})
# Chunks whose tables a worker keeps before it starts afresh.
KEPT_CHUNKS = 300_000


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: printable Latin-1
    characters stand for themselves, the others are numbered from code point 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class _Totals(dict):
    """Tokens per whole chunk, taken from the chunk's table when first asked for."""

    def __init__(self, counter: PrefixCounter) -> None:
        super().__init__()
        self.counter = counter

    def __missing__(self, chunk: str) -> int:
        if len(self) >= KEPT_CHUNKS:
            self.clear()
        total = self[chunk] = self.counter.table(chunk)[-1]
        return total


class PrefixCounter:
    """Token counts of all prefixes of a text for a byte-level BPE vocabulary in JSON form."""

    def __init__(self, definition: str) -> None:
        data = json.loads(definition)
        letters = byte_letters()
        raw = lambda token: bytes(letters[c] for c in token)
        merges = [m if isinstance(m, list) else m.split(" ") for m in data["model"]["merges"]]
        self.rank = {(raw(a), raw(b)): i for i, (a, b) in enumerate(merges)}
        self.tokens = {bytes([b]) for b in range(256)} | {a + b for a, b in self.rank}
        self.longest = max(map(len, self.tokens))
        special = [t["content"] for t in data["added_tokens"]]
        self.special = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self.halves = {a + b: (a, b) for a, b in self.rank}
        self.sides: dict[tuple[bytes, int], list[tuple[bytes, float]]] = {}
        self.agree: dict[tuple[bytes, bytes], bool] = {}
        self.chunks: dict[str, tuple[int, ...]] = {}
        self.totals = _Totals(self)

    def _side(self, token: bytes, side: int) -> list[tuple[bytes, float]]:
        """The parts of a token at its left (0) or right (1) end, smallest first, each with the
        rank of the merge that takes it into the next."""
        key = (token, side)
        if key not in self.sides:
            parts, taken = [], inf
            while token in self.halves:
                parts.append((token, taken))
                taken = self.rank[self.halves[token]]
                token = self.halves[token][side]
            self.sides[key] = [*reversed([*parts, (token, taken)])]
        return self.sides[key]

    def _agrees(self, left: bytes, right: bytes) -> bool:
        """Whether two tokens are the encoding of their joined text: no merge across the
        boundary comes before the merges that build the tokens (of equal ranks, the left one
        comes first)."""
        known = self.agree.get((left, right))
        if known is not None:
            return known
        if len(self.agree) >= KEPT_CHUNKS:
            self.agree.clear()
        ends, starts = self._side(left, 1), self._side(right, 0)
        i = j = 0
        while True:
            (a, a_taken), (b, b_taken) = ends[i], starts[j]
            across = self.rank.get((a, b), inf)
            if across < a_taken and across <= b_taken:
                known = False
                break
            if a_taken == b_taken == inf:
                known = True
                break
            if a_taken <= b_taken:
                i += 1
            else:
                j += 1
        self.agree[left, right] = known
        return known

    def _chunk(self, chunk: str) -> tuple[int, ...]:
        """Token counts after 1, 2, ... characters of a chunk."""
        data = chunk.encode()
        last, count = [b""], [0]
        for end in range(1, len(data) + 1):
            for start in range(max(0, end - self.longest), end):
                token = data[start:end]
                if token in self.tokens and (not start or self._agrees(last[start], token)):
                    last.append(token)
                    count.append(count[start] + 1)
                    break
        found = count[1:] if len(data) == len(chunk) else [count[e] for e in accumulate(len(c.encode()) for c in chunk)]
        if chunk in CONTRACTIONS:  # "'r" is a sign and a letter, chunks of their own
            found[1] = 2
        return tuple(found)

    def table(self, chunk: str) -> tuple[int, ...]:
        known = self.chunks.get(chunk)
        if known is None:
            if len(self.chunks) >= KEPT_CHUNKS:
                self.chunks.clear()
            known = self.chunks[chunk] = self._chunk(chunk)
        return known

    def _parts(self, text: str) -> Iterator[tuple[str, bool]]:
        """Text between special tokens, and the special tokens themselves."""
        parts = self.special.split(text) if self.special and self.special.search(text) else [text]
        yield from ((part, i % 2 == 1) for i, part in enumerate(parts) if part)

    def count(self, text: str) -> int:
        """Tokens of the whole text: the last entry of its table."""
        total = self.totals.__getitem__
        return sum(1 if special else sum(map(total, CHUNK.findall(part)))
                   for part, special in self._parts(text))

    def prefixes(self, text: str) -> np.ndarray:
        """Entry i: tokens of ``text[:i]``. An incomplete special token is ordinary text."""
        found, start, plain = [0], 0, ""
        for part, special in self._parts(text):
            if special:
                cut = self._plain(plain + part)[len(plain) + 1:-1]
                found += [start + n for n in cut]
                start, plain = found[-len(cut) - 1] + 1, ""
                found.append(start)
            else:
                plain = part
                found += [start + n for n in self._plain(part)[1:]]
        return np.array(found, np.int64)

    def _plain(self, text: str) -> list[int]:
        found, before, blank = [0], 0, ""
        for chunk in CHUNK.findall(text):
            counts = [before + n for n in self.table(chunk)]
            if blank and chunk[0].isspace():
                # Cut after the first blank of this chunk, the white space before is one chunk with it.
                counts[0] = before - self.table(blank)[-1] + self.table(blank + chunk[0])[-1]
            found += counts
            before += self.table(chunk)[-1]
            blank = chunk if chunk.isspace() else ""
        return found


@lru_cache(maxsize=2)
def load_counter(definition: str) -> PrefixCounter:
    return PrefixCounter(definition)


def token_counts(docs: DataFrame, tokenizer: str, prefixes: bool = False,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_bytes, n_tokens) of every whole text, null texts as empty ones.

    With ``prefixes`` there is also ``prefix_tokens``, an array whose entry i (from 0) is the
    exact token count of the first i characters; see :func:`tokens_in` and :func:`fitting`.
    ``tokenizer`` is the JSON file of a byte-level BPE vocabulary. Repeated rows stay repeated.
    """
    definition = Path(tokenizer).read_text(encoding="utf-8")
    names = ["id", "n_bytes", "n_tokens", *["prefix_tokens"] * prefixes]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = load_counter(definition)
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            tables = [counter.prefixes(t) for t in texts] if prefixes else None
            tokens = [int(t[-1]) for t in tables] if prefixes else [counter.count(t) for t in texts]
            columns = [batch.column("id"), pa.array([len(t.encode()) for t in texts], pa.int64()),
                       pa.array(tokens, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns + ([pa.array(tables, pa.list_(pa.int64()))] if prefixes else []),
                                             names=names)

    schema = "id bigint, n_bytes bigint, n_tokens bigint" + ", prefix_tokens array<bigint>" * prefixes
    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(count, schema).withColumnRenamed("id", id_col))


def tokens_in(characters, table: str = "prefix_tokens"):
    """Tokens of the first ``characters`` characters, from a stored table."""
    return F.get(table, F.least(F.lit(characters), F.size(table) - 1))


def fitting(budget: int, table: str = "prefix_tokens"):
    """The longest prefix, in characters, of at most ``budget`` tokens, from a stored table."""
    within = F.transform(table, lambda n, i: F.when(n <= budget, i))
    return F.array_max(within)
