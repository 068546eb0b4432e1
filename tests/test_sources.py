"""Readers and loads: provider responses, CSV lines, the company list and append-only stores."""

import json
import os
import tempfile

import pandas as pd
from sparkbars.sources.sinks import export_json_lines

# A made-up provider response for the tests.
GOOD = {"AAA": {"eventsData": {}, "firstTradeDate": {"formatted_date": "2021-01-04", "date": 1609718400},
                "currency": "USD", "instrumentType": "EQUITY", "timeZone": {"gmtOffset": -18000},
                "prices": [{"date": 1609718400, "high": 12.5, "low": 11.0, "open": 11.5, "close": 12.0,
                            "volume": 1000, "adjclose": 12.0, "formatted_date": "2021-01-04"}]}}


def _variant(mutate):
    doc = json.loads(json.dumps(GOOD))
    mutate(doc["AAA"])
    return json.dumps(doc)


def _bodies():
    def drop_currency(e):
        del e["currency"]

    def extra(e):
        e["extra"] = 1

    def null_close(e):
        e["prices"][0]["close"] = None

    def int_close(e):
        e["prices"][0]["close"] = 12

    def quoted_volume(e):
        e["prices"][0]["volume"] = "1000"

    def empty_prices(e):
        e["prices"] = []

    def events(e):
        e["eventsData"] = {"dividends": {"x": 1}}

    good = json.dumps(GOOD)
    return [
        (1, good, True), (2, _variant(drop_currency), False), (3, _variant(extra), False),
        (4, _variant(null_close), False), (5, _variant(int_close), False), (6, _variant(quoted_volume), False),
        (7, good[:-7], False), (8, _variant(empty_prices), True), (9, _variant(events), True),
        (10, json.dumps({"AAA": GOOD["AAA"], "BBB": GOOD["AAA"]}), False), (11, "[1, 2]", False),
    ]


def _python_valid(body):
    try:
        doc = json.loads(body)
    except ValueError:
        return False
    if not isinstance(doc, dict) or len(doc) != 1:
        return False
    (e,) = doc.values()
    kinds = {"currency": str, "instrumentType": str}
    if not isinstance(e, dict) or sorted(e) != sorted(["currency", "eventsData", "firstTradeDate",
                                                     "instrumentType", "prices", "timeZone"]):
        return False

    def no_null(v):
        if v is None:
            return False
        if isinstance(v, dict):
            return all(no_null(x) for x in v.values())
        if isinstance(v, list):
            return all(no_null(x) for x in v)
        return True

    def is_int(v):
        return isinstance(v, int) and not isinstance(v, bool)

    if not isinstance(e["eventsData"], dict) or not no_null(e["eventsData"]):
        return False
    f = e["firstTradeDate"]
    if not (isinstance(f, dict) and sorted(f) == ["date", "formatted_date"] and is_int(f["date"])
            and isinstance(f["formatted_date"], str)):
        return False
    if not all(isinstance(e[k], t) for k, t in kinds.items()):
        return False
    tz = e["timeZone"]
    if not (isinstance(tz, dict) and list(tz) == ["gmtOffset"] and is_int(tz["gmtOffset"])):
        return False
    if not isinstance(e["prices"], list):
        return False
    keys = sorted(["date", "high", "low", "open", "close", "volume", "adjclose", "formatted_date"])
    for p in e["prices"]:
        if not isinstance(p, dict) or sorted(p) != keys:
            return False
        if not (is_int(p["date"]) and is_int(p["volume"]) and isinstance(p["formatted_date"], str)):
            return False
        if not all(isinstance(p[k], float) for k in ["high", "low", "open", "close", "adjclose"]):
            return False
    return True


def _python_rows(payload_id, body):
    try:
        doc = json.loads(body)
    except ValueError:
        return []
    if not isinstance(doc, dict):
        return []
    out = []
    for ticker, e in doc.items():
        prices = e.get("prices") if isinstance(e, dict) else None
        if not isinstance(prices, list):
            continue
        for p in prices:
            p = p if isinstance(p, dict) else {}

            def num(k):
                v = p.get(k)
                return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None

            def whole(k):
                v = p.get(k)
                return v if isinstance(v, int) and not isinstance(v, bool) else None

            fd = p.get("formatted_date")
            out.append((payload_id, ticker, whole("date"), num("high"), num("low"), num("open"), num("close"),
                        whole("volume"), num("adjclose"), fd if isinstance(fd, str) else None))
    return out


def test_json_lines_round_trip(spark):
    df = spark.createDataFrame([(1, "a\"b", 1.5, None), (2, None, 0.1, 3.25)], "id long, s string, f float, d double")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/lines"
    lines = [json.loads(r.line) for r in export_json_lines(df, folder).collect()]
    import numpy as np

    back = sorted(lines, key=lambda v: v[0])
    assert back[0] == [1, 'a"b', 1.5, None]
    assert back[1][0] == 2 and back[1][1] is None and np.float32(back[1][2]) == np.float32(0.1)
    assert back[1][3] == 3.25
    assert isinstance(pd.DataFrame(back), pd.DataFrame)
