"""Landed JSON lines: records, quarantine reasons, drift and duplicate lines.

The lines below are made up for the test, including the deliberately broken ones.
"""

from __future__ import annotations

import datetime as dt
import decimal
import os

import pytest
from tests.conftest import data_root

BOM = "\ufeff"
LINES = [
    ("f1", 1, '{"id": 1, "date": "2024-03-05", "account": 7, "kind": "fee", "amount": 12.345, "currency": "EUR", "tags": ["a", null], "note": "caf\\u00e9 \\"q\\""}'),
    ("f1", 2, "   "),
    ("f1", 3, BOM + '{"id": 2, "date": "2023-02-29", "amount": "12,50", "extra": 1}\r'),
    ("f1", 4, '{"id": 3, "date": "2024-03-0'),
    ("f1", 5, '{"id": 4.5}'),
    ("f1", 6, '{"date": "2024-03-05"}'),
    ("f1", 7, '{"id": "5"}'),
    ("f1", 8, '[1, 2]'),
    ("f1", 9, '{"id": 6} trailing'),
    ("f1", 10, '{"id": 7, "account": 1.0, "tags": ["x", 1], "note": null, "amount": -0.005}'),
    ("f1", 11, '{"id": 7, "account": 1.0, "tags": ["x", 1], "note": null, "amount": -0.005}'),
    ("f2", 1, ""),
    ("f2", 2, '{"id": 8, "amount": 1e2, "date": 20240305}'),
]


def frame(spark):
    return spark.createDataFrame(LINES, "file_path string, line_no int, line string")


def test_strict_dates_stop_the_load_before_writing(spark, scratch):
    from quayside.plans import landed as landed_jobs
    root = os.path.join(data_root(), "sf0.001")
    target = os.path.join(scratch, "t")
    with pytest.raises(ValueError):
        landed_jobs.publish_landed_json(spark, root, target=target, quarantine=os.path.join(scratch, "q"),
                                        strict_dates=True)
    assert not os.path.exists(target)
    lenient = landed_jobs.publish_landed_json(spark, root, target=target, quarantine=os.path.join(scratch, "q"))
    assert lenient.where("date is null and date_text is not null").count() > 0


def _python_classifier():
    """The landed-line rules restated in plain Python, as an independent check."""
    import datetime as dt
    import decimal
    import json
    import re

    pattern = re.compile(r"^(\d{4})-(\d{2})-(\d{2})(?:[T ]([01]\d|2[0-3]):([0-5]\d):([0-5]\d)"
                         r"(?:\.(\d{1,6}))?(Z|[+-]\d{2}:\d{2})?)?\Z", re.A)

    def parse_date(text):
        m = pattern.match(text) if isinstance(text, str) else None
        if not m:
            return None
        y, mo, d, h, mi, s, f, z = m.groups()
        try:
            value = dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0),
                                int((f or "").ljust(6, "0") or 0))
        except ValueError:
            return None
        if z and z != "Z":
            sign = 1 if z[0] == "+" else -1
            value -= sign * dt.timedelta(hours=int(z[1:3]), minutes=int(z[4:6]))
        return value

    def is_int(v):
        return isinstance(v, int) and not isinstance(v, bool)

    def classify(line):
        text = (line[1:] if line.startswith("\ufeff") else line).strip(" \t\r\n")
        if not text:
            return None, None
        try:
            obj = json.loads(text, parse_float=decimal.Decimal)
        except ValueError:
            return "not_json", None
        if not isinstance(obj, dict):
            return "not_json", None
        if not is_int(obj.get("id")) or not -2 ** 63 <= obj["id"] < 2 ** 63:
            return "bad_id", None

        def typed(key, check):
            value = obj.get(key)
            return value if check(value) else None

        amount = typed("amount", lambda v: is_int(v) or isinstance(v, decimal.Decimal))
        if amount is not None:
            amount = decimal.Decimal(amount).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)
        date_text = typed("date", lambda v: isinstance(v, str))
        return None, (obj["id"], date_text, parse_date(date_text), typed("account", is_int),
                      typed("kind", lambda v: isinstance(v, str)), amount,
                      typed("currency", lambda v: isinstance(v, str)),
                      typed("tags", lambda v: isinstance(v, list) and all(x is None or isinstance(x, str) for x in v)),
                      typed("note", lambda v: isinstance(v, str)))
    return classify
