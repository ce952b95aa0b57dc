"""URL list entries hold from their addition until the next change."""

from __future__ import annotations

import datetime as dt

from conformer.llm.url_lists import judge_captures


def day(n):
    return None if n is None else dt.datetime(2024, 1, n)


def test_captures_are_judged_at_fetch_time(spark):
    changes = [("bad", "Shop.example", True, 5), ("bad", "shop.example", False, 10), ("bad", "shop.example", True, 20), ("ads", "example", True, 8), ("bad", None, True, 1)]
    captures = [
        (1, "http://www.shop.example/a?b", 4), (2, "https://u:p@SHOP.example.:80/", 5), (3, "http://shop.example", 10),
        (4, "http://shop.example", 25), (5, "http://myshop.other", 25), (6, None, 25), (7, "http://shop.example", None), (7, "no url", 9),
    ]
    got = judge_captures(
        spark.createDataFrame([(i, u, day(t), "x") for i, u, t in captures], "page_id long, url string, fetched_at timestamp_ntz, entries string"),
        spark.createDataFrame([(a, b, c, day(t)) for a, b, c, t in changes], "list_name string, host string, listed boolean, changed_at timestamp_ntz"),
    )
    found = sorted((r["page_id"], r["host"] or "", tuple(r["lists"]), r["listed_since"], r["kept"]) for r in got.collect())
    assert found == [
        (1, "www.shop.example", (), None, True),
        (2, "shop.example", ("bad",), day(5), False),
        (3, "shop.example", ("ads",), day(8), False),
        (4, "shop.example", ("ads", "bad"), day(8), False),
        (5, "myshop.other", (), None, True),
        (6, "", (), None, True),
        (7, "", (), None, True),
        (7, "shop.example", (), None, True),
    ]
