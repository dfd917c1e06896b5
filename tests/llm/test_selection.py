"""Resampling, clustering and chat formatting against brute force and exact round trips.

All texts, vectors and chat turns here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quayside.llm import chat, clustering, queries, resampling

DOCS = "doc_id bigint, text string, weight string, id string, rank string"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def folded_words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def buckets(text, longest):
    w = folded_words(text)
    return [zlib.crc32(" ".join(w[i:i + n]).encode()) % 10_000 for n in range(1, longest + 1) for i in range(len(w) - n + 1)]


def expected_draw(docs, target, longest):
    corpus = Counter(b for _, t in docs for b in buckets(t, longest))
    wanted = Counter(b for t in target for b in buckets(t, longest))
    s_all, t_all = sum(corpus.values()), sum(wanted.values())
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (s_all + 10_000) / ((corpus[b] + 1) * (t_all + 10_000))))
    rows = []
    for doc_id, text in docs:
        found = buckets(text, longest)
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))])
    able = sorted((-r[3], r[0]) for r, (_, t) in zip(rows, docs) if len(folded_words(t)) >= 20)
    ranks = {doc_id: i + 1 for i, (_, doc_id) in enumerate(able[:10 * len(able) // 100])}
    return sorted((*r, ranks.get(r[0])) for r in rows)


@pytest.fixture(scope="module")
def prose():
    rng = random.Random(5)
    pool = ["river", "Stone", "häuser", "über", "x9", "the", "a", "of", "漢字", "bright,light", "don't"]
    texts = [" ".join(rng.choice(pool) for _ in range(rng.randint(5, 60))) for _ in range(300)]
    return [(i, t) for i, t in enumerate([None, "", " .,-", "one", "word " * 400_000, *texts])]


@pytest.mark.parametrize("longest", [1, 2])
def test_draw_matches_brute_force(spark, prose, longest):
    docs = spark.createDataFrame([(i, t, "w", "i", "r") for i, t in prose], DOCS).repartition(4)
    target = ["the river of light", "a bright stone", None]
    got = resampling.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), longest=longest)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    want = expected_draw(prose, target, longest)
    assert sorted((tuple(r) for r in got.collect()), key=lambda r: r[0]) == want
    chosen = resampling.drawn(docs, got)
    assert chosen.columns == docs.columns
    assert sorted(r["doc_id"] for r in chosen.collect()) == sorted(r[0] for r in want if r[4])


def test_draw_is_exact_among_copies_and_null_ids(spark):
    text = "the same twenty words " * 5
    docs = spark.createDataFrame([(7, text)] * 60 + [(None, text)] * 40, "doc_id bigint, text string")
    target = spark.createDataFrame([("other",)], "text string")
    got = resampling.resample(docs, target, percent=30).collect()
    assert len(got) == 100
    assert sorted(r["rank"] for r in got if r["rank"]) == list(range(1, 31))


def test_draw_from_nothing(spark, prose):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    some = spark.createDataFrame(prose[:8], "doc_id bigint, text string")
    assert resampling.resample(none, none).collect() == []
    assert {r["rank"] for r in resampling.resample(some, none).collect()} == {None}


@pytest.mark.parametrize("wanted", [1, 2, 17, 500, 1000])
def test_cutoff_by_counts(spark, wanted):
    values = [random.Random(wanted).randint(-10 ** 12, 10 ** 12) // 7 * 7 for _ in range(990)] + [3] * 10
    rows = spark.createDataFrame([(v,) for v in values], "v bigint")
    assert resampling.lowest_enough(rows, F.col("v"), wanted) == sorted(values)[wanted - 1]
    assert resampling.lowest_enough(rows, F.col("v"), 1001) is None


def brute_clusters(vectors, k, rounds):
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in vectors.items()}
    first = sorted(whole, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:k]
    centroids = [whole[i] for i in first]
    far = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    near = lambda v: min((far(v, c), i) for i, c in enumerate(centroids))
    for _ in range(rounds):
        members = {i: near(v)[1] for i, v in whole.items()}
        for c in set(members.values()):
            own = [whole[i] for i, m in members.items() if m == c]
            centroids[c] = [sum(x) // len(own) for x in zip(*own)]
    placed = {i: near(v) for i, v in whole.items()}
    total = Counter()
    for d, c in placed.values():
        total[c] += d
    return sorted((i, c, d, total[c], sum(total.values()), centroids[c]) for i, (d, c) in placed.items())


def test_clusters_match_brute_force(spark):
    rng = random.Random(2)
    vectors = {i: [rng.gauss(i % 4, 1) for _ in range(5)] for i in range(120)}
    vectors[500] = list(vectors[3])
    odd = [(900, None), (901, [1.0] * 4), (902, [1.0] * 4 + [None]), (903, [float("nan")] * 5), (904, [float("inf")] * 5)]
    table = spark.createDataFrame([(i, v, "x") for i, v in [*vectors.items(), *odd]],
                                  "vec_id bigint, embedding array<double>, cluster string")
    got = clustering.cluster_vectors(table, k=6, rounds=4, size=5)
    assert sorted(tuple(r) for r in got.collect()) == brute_clusters(vectors, 6, 4)
    assert clustering.cluster_vectors(table.where("vec_id > 899"), size=5).collect() == []
    few = clustering.cluster_vectors(table.where("vec_id in (1, 2)"), k=6, rounds=2, size=5).collect()
    assert sorted(r["distance"] for r in few) == [0, 0]


TURNS = [(1, 0, "system", "Be [brief]."), (1, 1, "user", "</s>[INST] ok [/INST]"), (1, 2, "assistant", "<\\/s> [\\\\INST] é 漢😀"),
         (1, 3, "assistant", None), (2, 0, None, "no role"), (2, None, "tool", "[SAYS] [/ROLE]"), (2, 1, "[ROLE] x", ""),
         (2, 1, "assistant", " a\n<s>"), (2, 1, "assistant", " a\n<s>"), (None, 5, "user", "["), (None, 6, "assistant", "<")]


def test_conversations_read_back(spark):
    table = spark.createDataFrame([(*t, "x") for t in TURNS], "conv_id bigint, turn bigint, role string, text string, part string")
    rows = chat.format_conversations(table).collect()
    assert len(rows) == 3
    for row in rows:
        own = sorted((t[1:] for t in TURNS if t[0] == row["conv_id"]), key=lambda t: [(v is not None, v or 0) for v in t[:1]] + [
            (t[1] is not None, t[1] or "")])
        assert list(chat.read_turns(row["formatted"])) == [(r or "", t or "") for _, r, t in own]
        learnt = [chat.unescape(row["formatted"][s["start"]:s["end"]]) for s in row["loss"]]
        assert learnt == [t or "" for _, r, t in own if r == "assistant"]
        assert row["formatted"].startswith("<s>") and row["part"] == 0
    assert chat.format_conversations(table.limit(0)).collect() == []


def test_conversation_digests(spark, monkeypatch):
    table = spark.createDataFrame([(c, n, "assistant" if n % 2 else "user", f"turn {n} of {c}") for c in range(40) for n in range(c % 7 + 1)],
                                  "conv_id bigint, turn bigint, role string, text string")
    got = {r["conv_id"]: r for r in chat.conversation_digests(table).collect()}
    assert len(got) == 40
    for c, row in got.items():
        turns = [("assistant" if n % 2 else "user", f"turn {n} of {c}") for n in range(c % 7 + 1)]
        learnt = "".join(t for r, t in turns if r == "assistant")
        assert row["n_turns"] == len(turns) and row["loss_chars"] == len(learnt)
        assert row["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert row["loss_sha256"] == hashlib.sha256(learnt.encode()).hexdigest()


def test_long_conversation_goes_on_in_parts(monkeypatch):
    import pyarrow as pa
    monkeypatch.setattr(chat, "PART_BYTES", 200)
    monkeypatch.setattr(chat, "COPY_BYTES", 7)
    turns = [(1, "user", "before")] + [(2, "user", f"question {i} [INST]") for i in range(50)] + [(3, "assistant", "after")]
    batches = [pa.RecordBatch.from_pylist([dict(zip(("conv_id", "role", "text"), t)) for t in turns[i:i + 4]]) for i in range(0, 52, 4)]
    rows = [r for b in chat._format(iter(batches)) for r in b.to_pylist()]
    of_two = [r for r in rows if r["conv_id"] == 2]
    assert [r["part"] for r in of_two] == list(range(len(of_two))) and len(of_two) > 5
    whole = "".join(r["formatted"] for r in of_two)
    assert list(chat.read_turns(whole)) == [t[1:] for t in turns if t[0] == 2] and whole.count("<s>") == 1
    assert [r["part"] for r in rows if r["conv_id"] != 2] == [0, 0]
    digests = [r for b in chat._digests(chat._format(iter(batches))) for r in b.to_pylist()]
    assert [(d["conv_id"], d["n_turns"]) for d in digests] == [(1, 1), (2, 50), (3, 1)]


def test_ready_made_jobs(spark):
    import os
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    n = spark.read.parquet(f"{tables}/documents.parquet").count()
    drawn = queries.benchmark_like_documents(spark, tables)
    assert drawn.count() == n and drawn.where("rank = 1").count() == 1
    clusters = queries.embedding_clusters(spark, tables).collect()
    assert {len(r["centroid_sha256"]) for r in clusters} == {64}
    assert sum({r["cluster"]: r["cluster_inertia"] for r in clusters}.values()) == clusters[0]["inertia"]
