"""Plain-Python reference answers over stored responses, for brute-force checks."""

from __future__ import annotations

import json
from urllib.parse import parse_qs, urlparse

import duckdb


def _no_constants(name):
    raise ValueError(name)


def load(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    cols = "page_id, crawl_id, feed, request_start, request_page, fetched_at, http_status, body"
    rows = con.sql(f"SELECT {cols} FROM read_parquet('{root}/feed_pages.parquet')").fetchall()
    return [dict(zip(cols.split(", "), r)) for r in rows]


def parse(resp):
    """The page object of a usable response, else None."""
    if resp["http_status"] != 200 or resp["body"] is None:
        return None
    try:
        page = json.loads(resp["body"], parse_constant=_no_constants)
    except ValueError:
        return None
    return page if isinstance(page, dict) else None


def items(page, feed):
    emb = page.get("_embedded")
    arr = emb.get(feed) if isinstance(emb, dict) else None
    return arr if isinstance(arr, list) else []


def get(obj, *path):
    for p in path:
        if not isinstance(obj, dict):
            return None
        obj = obj.get(p)
    return obj


def page_records(resps):
    out = []
    for r in resps:
        page = parse(r) if r["feed"] == "events" else None
        if page is None:
            continue
        for i, rec in enumerate(items(page, "events")):
            out.append((r["page_id"], i, get(rec, "id"), get(rec, "dates", "start", "dateTime"),
                        get(rec, "dates", "start", "localDate"), get(rec, "dates", "status", "code"),
                        r["fetched_at"]))
    return out


def page_manifest(resps):
    out = []
    for r in resps:
        page = parse(r)
        if page is None:
            continue
        its = items(page, r["feed"])
        last = its[-1] if its else None
        bookmark = get(last, "dates", "start", "dateTime") if (r["feed"] == "events" and last is not None) else None
        out.append((r["page_id"], r["feed"], len(its), get(page, "_links", "next", "href") is None, bookmark))
    return out


def quarantine(resps):
    out = []
    for r in resps:
        if r["http_status"] != 200:
            reason = "http_error"
        elif r["body"] is None or not r["body"].strip():
            reason = "no_body"
        elif parse(r) is None:
            reason = "unparsable"
        else:
            continue
        out.append((r["page_id"], r["crawl_id"], r["feed"], r["http_status"], r["fetched_at"], reason))
    return out


def next_cursor(resps, max_pages=5, lookback=20):
    out = []
    for r in resps:
        page = parse(r) if r["feed"] == "events" else None
        if page is None:
            continue
        href = get(page, "_links", "next", "href")
        if href is None:
            out.append((r["page_id"], r["crawl_id"], None, None, False, None))
            continue
        q = parse_qs(urlparse(href).query, keep_blank_values=True)
        start = q.get("startDateTime", [None])[0]
        number = q.get("page", [None])[0]
        number = int(number) if number is not None and number.lstrip("-").isdigit() else None
        stalled = False
        if number == max_pages:
            starts = [get(x, "dates", "start", "dateTime") for x in items(page, "events")][::-1][:lookback]
            found = [s for s in starts if s not in (None, "")]
            start, number = (found[0] if found else None), 0
            stalled = not found
        if stalled:
            followed = None
        else:
            followed = any(o["crawl_id"] == r["crawl_id"] and o["request_start"] == start
                           and o["request_page"] == number
                           and (o["fetched_at"], o["page_id"]) > (r["fetched_at"], r["page_id"]) for o in resps)
        out.append((r["page_id"], r["crawl_id"], start, number, stalled, followed))
    return out


def crawl_summary(resps):
    runs = {}
    for r in resps:
        runs.setdefault(r["crawl_id"], []).append(r)
    out = []
    for crawl, rs in runs.items():
        pages = [(r, parse(r)) for r in rs]
        valid = [(r, p) for r, p in pages if p is not None]
        seen, retries = set(), 0
        for r in sorted(rs, key=lambda x: (x["fetched_at"], x["page_id"])):
            key = (r["request_start"], r["request_page"])
            retries += key in seen
            seen.add(key)
        out.append((crawl, min(r["feed"] for r in rs), min(r["fetched_at"] for r in rs),
                    max(r["fetched_at"] for r in rs), len(rs), len(valid),
                    sum(r["http_status"] != 200 for r in rs),
                    sum(r["http_status"] == 200 and p is None for r, p in pages),
                    sum(len(items(p, r["feed"])) for r, p in valid), retries,
                    any(get(p, "_links", "next", "href") is None for r, p in valid)))
    return out
