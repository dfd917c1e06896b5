"""Numbered lines of text files, and landed files whose columns drift apart."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quayside.plans import publishing


def write(path, columns):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    pq.write_table(pa.table(columns), path)


def test_drifted_files_lose_nothing(spark, scratch):
    attrs = lambda values, *fields: pa.array(values, pa.struct(fields))
    write(f"{scratch}/in/day=1/a.parquet", {"id": pa.array([1, 1], pa.int32()), "attrs": attrs([{"n": 5}, None], ("n", pa.int32()))})
    write(f"{scratch}/in/day=2/b.parquet", {"NOTE": ["x"], "ATTRS": attrs([{"K": "k", "N": 2}], ("K", pa.string()), ("N", pa.int32())),
                                            "ID": pa.array([2], pa.int32())})
    write(f"{scratch}/in/day=3/c.parquet", {"id": pa.array([3 << 40]), "tags": [["t", None]], "attrs": attrs([{"n": 3 << 40}], ("n", pa.int64()))})
    got = publishing.merge_drifted_files(spark, f"{scratch}/in", f"{scratch}/out")
    assert got.columns == ["id", "tags", "attrs", "note"]
    rows = sorted(((r["id"], r["tags"], r["attrs"] and tuple(r["attrs"]), r["note"]) for r in got.collect()), key=str)
    assert rows == sorted([(1, None, (5, None), None), (1, None, None, None), (2, None, (2, "k"), "x"),
                           (3 << 40, ["t", None], (3 << 40, None), None)], key=str)
    assert len(got.inputFiles()) == 1
