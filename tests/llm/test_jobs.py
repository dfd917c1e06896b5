"""The ready-made corpus jobs and the pipeline over small tables, against plain Python.

All texts here are made up for the tests, credentials included.
"""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import Counter

import corpus_pipeline
import pytest
from pyspark.sql import functions as F
from quayside.llm import lines, queries, quality

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars int, score string, n_lines_removed string"
NOTE = "Printed at the foot of every page."


def prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices(["sto", "rin", "eld", "wen", "ka", "lu"], k=3)) for _ in range(n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder of documents and benchmark items; documents by number, texts by document."""
    rng, root = random.Random(12), str(tmp_path_factory.mktemp("tables"))
    texts = {i: prose(rng, 80) + "\n" + NOTE for i in range(40)}
    item = prose(rng, 40)
    texts |= {100: texts[3], 101: prose(rng, 20) + " " + item + " " + prose(rng, 20), 102: None, 103: "", 104: "12 34 !",
              105: "password = abcdef0123456789 and then " + prose(rng, 60), 106: prose(rng, 3000)}
    rows = [(i, t, "xx" if i % 2 else None, f"site{i % 13}", len(t or ""), f"own {i}", "kept") for i, t in texts.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{root}/benchmark.parquet")
    return root, texts


def test_pipeline_drops_what_it_should_and_keeps_the_rest(spark, tables):
    root, texts = tables
    packed = corpus_pipeline.run(spark, root).collect()
    assert {r["doc_id"] for r in packed} == set(texts) - {100, 101, 102, 103, 104}
    filled = Counter()
    for r in packed:
        filled[r["sequence_id"]] += r["length"]
    assert max(filled.values()) <= 1024


def test_stages_leave_columns_named_like_their_results_alone(spark, tables):
    root, texts = tables
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, root)
        assert docs.columns == spark.read.parquet(f"{root}/documents.parquet").columns, name
    for r in docs.collect():
        assert (r["score"], r["n_lines_removed"], r["lang"]) == (f"own {r['doc_id']}", "kept", "xx")
        assert r["text"] == texts[r["doc_id"]].replace("\n" + NOTE, "") and r["n_chars"] == len(r["text"])


def test_digests_of_secrets_and_repeats(spark, tables):
    root, texts = tables
    found = {r["doc_id"]: r for r in queries.document_secrets(spark, root).collect()}
    # Hexadecimal characters of the made-up password count as a string of their own.
    told = "assign:0:27,hex:11:27"
    assert (found[105]["n_assign"], found[105]["n_hex"], found[105]["n_access"]) == (1, 1, 0)
    assert found[105]["base_sha256"] == hashlib.sha256(told.encode()).hexdigest()
    assert found[102]["base_sha256"] == hashlib.sha256(b"").hexdigest() and found[102]["spans"] == ""
    kept = {r["doc_id"]: r for r in queries.documents_without_repeats(spark, root).collect()}
    for i, text in texts.items():
        data = (text or "").encode()
        gone = len(data) if i in (3, 100) else 0
        assert (kept[i]["n_bytes"], kept[i]["n_removed"], kept[i]["n_spans"]) == (len(data), gone, int(gone > 0))
        assert kept[i]["kept_sha256"] == hashlib.sha256(b"" if gone else data).hexdigest()


def test_held_out_documents_and_hex_fingerprints(spark, tables):
    root, texts = tables
    scores = {r["doc_id"]: r["held_out"] for r in queries.document_scores(spark, root).collect()}
    assert scores == {i: zlib.crc32(str(i).encode()) % 10 == 0 for i in texts}
    groups = {r["doc_id"]: r for r in queries.near_duplicate_groups(spark, root).collect()}
    assert groups[102]["fingerprint"] == "0" * 16 and groups[103]["component_id"] == 102
    assert groups[100]["component_id"] == 3 and all(len(r["fingerprint"]) == 16 for r in groups.values())


def test_boilerplate_matches_plain_counts(spark):
    rng = random.Random(7)
    texts = [(i, "\n".join(rng.choices([f"line {k}" for k in range(25)], k=6)) + f"\nown {i}", f"site{rng.randrange(9)}")
             for i in range(60)]
    sites: dict[str, set] = {}
    for _, text, site in texts:
        for line in text.split("\n"):
            sites.setdefault(line, set()).add(site)
    frame = spark.createDataFrame(texts, "doc_id bigint, text string, source string")
    got = {r["doc_id"]: r["text"] for r in lines.remove_boilerplate(frame, min_sites=7).collect()}
    assert got == {i: "\n".join(x for x in t.split("\n") if len(sites[x]) < 7) for i, t, _ in texts}
    assert any(len(s) >= 7 for s in sites.values()) and any(1 < len(s) < 7 for s in sites.values())


def test_texts_without_a_language_are_judged_by_themselves(spark):
    """Clean texts of a missing language, an empty one and of pooled small ones differ in word length."""
    rng = random.Random(5)
    word = lambda n: "".join(rng.choices("abcdefghij", k=n))
    kinds = {None: 3, "": 9, "tiny": 20}
    rows = [(1000 * k + i, " ".join(word(n) for _ in range(80)), lang, "s")
            for k, (lang, n) in enumerate(kinds.items()) for i in range(10 if lang == "tiny" else 60)]
    found = quality.quality_rules(spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string"), min_group=40)
    assert found.where(~F.col("kept")).count() == 0
