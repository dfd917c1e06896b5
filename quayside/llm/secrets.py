"""Finding secrets in texts: known forms, and strings too random to be words.

The second kind is found by the Shannon entropy of a window that slides over each long
unbroken string. Every character class (hexadecimal digits, or letters and digits with the
signs of base 64) has its own threshold, because it has its own highest possible entropy,
and is judged wherever a string has a long enough run of it: a hexadecimal key is found
also behind ``sig=`` or in a path.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from math import log2

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Known forms in the order they are listed: pattern, group that is measured, its least length.
FORMS = {
    "assign": (re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
                          re.ASCII | re.IGNORECASE), 2, 12),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile("[0-9a-f]+"), 0, 16),
}
ENTROPY = "entropy"
KINDS = (*FORMS, ENTROPY)
WINDOW = 20
# Character classes with the entropy in bits per character from which a window is random.
CLASSES = ((re.compile("[0-9a-fA-F]{20,}"), 3.1), (re.compile("[A-Za-z0-9+/_=-]{20,}"), 3.8))
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
# Pairs of letters that words hardly ever have, though a random string soon does.
RARE_PAIRS = (("q", "abcdefghijkmnopqrstvwxyz"), ("j", "bcdfghjklmnpqrtvwxz"), ("v", "bcdfghjkmnpqtwxz"), ("x", "bdgjknqrvxz"),
              ("z", "fjqvx"), ("bcdfghjkmqsvwz", "x"), ("bdfgjkmpqvwxz", "q"), ("cfgjkmpqvwxz", "j"), ("bcfgjkmpqtvwxz", "v"),
              ("bdfghjkmpqvwx", "z"))
# A capital after a small letter begins a new word, but words of two letters are few.
UNLIKE_WORDS = "|".join(["[a-z](?!As|At|By|Do|Id|If|In|Is|It|No|Of|On|Or|To|Up)[A-Z]{1,2}[a-z][A-Z]",
                         *[f"[{a}{a.upper()}][{b}]|[{a.upper()}][{b.upper()}]" for a, b in RARE_PAIRS]])
# Strings that look random but give nothing away: UUIDs, content digests, words without a digit.
ALLOWED = (r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}", r"sha(1|256|512)-[A-Za-z0-9+/=]+",
           rf"(?!.*(?:{UNLIKE_WORDS}))[^0-9]+")
# What any finding contains; texts without it are not sent to Python.
SUSPICIOUS = r"(?i:passw|secret|token|api_?key)|AKIA|[0-9a-f]{16}|[A-Za-z0-9+/_=-]{20}"

SPANS = "array<struct<kind: string, start: int, end: int>>"


def random_stretches(text: str, threshold: float) -> Iterator[tuple[int, int]]:
    """Maximal unions of windows whose entropy reaches ``threshold``.

    Moving the window by one changes two counts, and the entropy is kept as the sum of
    count * log2(count), so a step costs the same for any window.
    """
    weight = [0.0, *(n * log2(n) for n in range(1, WINDOW + 1))]
    most = WINDOW * (log2(WINDOW) - threshold)
    counts = Counter(text[:WINDOW])
    total, start, end = sum(weight[n] for n in counts.values()), None, 0
    for at in range(len(text) - WINDOW + 1):
        if at:
            gone, come = text[at - 1], text[at + WINDOW - 1]
            total += weight[counts[gone] - 1] - weight[counts[gone]]
            counts[gone] -= 1
            total += weight[counts[come] + 1] - weight[counts[come]]
            counts[come] += 1
        if total <= most + 1e-9:
            if start is not None and at > end:
                yield start, end
                start = None
            start = at if start is None else start
            end = at + WINDOW
    if start is not None:
        yield start, end


def random_spans(text: str) -> list[tuple[int, int]]:
    """Random stretches of every run of one character class in ``text``; those that meet are one."""
    found = sorted((run.start() + a, run.start() + b) for chars, threshold in CLASSES for run in chars.finditer(text)
                   for a, b in random_stretches(run[0], threshold))
    spans: list[tuple[int, int]] = []
    for start, end in found:
        if spans and start <= spans[-1][1]:
            start, end = spans[-1][0], max(end, spans.pop()[1])
        spans.append((start, end))
    return spans


def find_secrets(text: str, allowed: Sequence[re.Pattern] = ()) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points, by start and then kind; known forms and random strings."""
    found = []
    for kind, (pattern, group, least) in FORMS.items():
        found += [(kind, *m.span()) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    for m in CANDIDATE.finditer(text):
        if not any(p.fullmatch(m[0]) for p in allowed):
            found += [(ENTROPY, m.start() + a, m.start() + b) for a, b in random_spans(m[0])]
    return sorted(found, key=lambda f: (f[1], KINDS.index(f[0])))


def secret_spans(docs: DataFrame, allowed: Sequence[str] = ALLOWED,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, spans): the secrets of every whole text, an empty array if it has none or is null.

    ``allowed`` are patterns of whole strings that are never reported for their entropy;
    known forms are reported in any case. Repeated rows stay repeated.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = [re.compile(p) for p in allowed]
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end"), s)) for s in find_secrets(t, known)] if t else []
                     for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(spans, kind)], names=["id", "spans"])

    text = F.col(text_col)
    return (docs.select(F.col(id_col).cast("long").alias("id"), F.when(text.rlike(SUSPICIOUS), text).alias("text"))
            .mapInArrow(scan, f"id bigint, spans {SPANS}").withColumnRenamed("id", id_col))
