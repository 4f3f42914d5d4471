"""Revisit records against a plain search for the latest earlier response; all records are invented."""

import random
from datetime import datetime, timedelta

from hiyari.llm.revisits import canonical_url, resolve_revisits
from pyspark.sql import functions as F

COLUMNS = "record_id long, kind string, url string, captured_at timestamp, status int, headers map<string,string>, body string, hour int"


def test_canonical_url(spark):
    urls = {"HTTP://www.A.org:80/B/#x": "http://a.org/B", "https://a.org:443": "https://a.org", "https://a.org:80/?q=1": "https://a.org:80/?q=1", "a/b#c": "a/b"}
    got = spark.createDataFrame([(u,) for u in urls], "url string").select("url", canonical_url(F.col("url")).alias("c")).collect()
    assert {r.url: r.c for r in got} == urls


def test_equals_a_plain_search(spark):
    rng = random.Random(9)
    start = datetime(2024, 3, 1)
    rows = []
    for i in range(400):
        kind = rng.choice(["response", "revisit", "revisit"])
        url = "http://hot.org/" if rng.random() < 0.5 else rng.choice(["http://a.org/x#1", "http://www.a.org/x", "http://b.org", None])
        at = start + timedelta(minutes=rng.randint(0, 900)) if rng.random() < 0.95 else None
        headers = {"date": str(i), "content-length": str(i)} | ({"etag": rng.choice("pq")} if rng.random() < 0.7 else {})
        rows.append((i, kind, url, at, rng.choice([200, 200, 404]) if kind == "response" else 304, headers if rng.random() < 0.95 else None, f"body {i}" if kind == "response" else None, 0))
    page = lambda url: (url or "").split("#")[0].replace("www.", "").rstrip("/")
    got = {r.record_id: r for r in resolve_revisits(spark.createDataFrame(rows, COLUMNS)).collect()}
    assert set(got) == {r[0] for r in rows if r[1] == "revisit"}
    for i, r in got.items():
        _, _, url, at, _, headers, _, _ = rows[i]
        earlier = [x for x in rows if x[1] == "response" and x[4] == 200 and url and at and x[2] and x[3] and page(x[2]) == page(url) and (x[3], x[0]) < (at, i)]
        best = max(earlier, key=lambda x: (x[3], x[0]), default=None)
        assert r.response_id == (best and best[0])
        etag = (headers or {}).get("etag")
        if best is None or (etag and etag != (best[5] or {}).get("etag")):
            assert r.body is None and r.outcome == ("validator differs" if best else "no earlier response")
        else:
            new = {k: v for k, v in (headers or {}).items() if k != "content-length"}
            assert (r.outcome, r.body, r.headers) == ("resolved", best[6], (best[5] or {}) | new)


def test_empty_table(spark):
    assert resolve_revisits(spark.createDataFrame([], COLUMNS)).count() == 0
