"""Sequential, record-by-record versions of the load rules, for testing the Spark jobs.

They follow the rules literally, one run at a time in run_id order, on rows
collected from small test tables.
"""

from __future__ import annotations

import datetime as dt
import json
import re

import pyarrow.parquet as pq

DAY_FIRST = re.compile(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$")
YEAR_FIRST = re.compile(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$")
ABSENT = object()


def rows(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def parse(body):
    if body is None:
        return None
    try:
        return json.loads(body)
    except ValueError:
        return None


def is_int(x) -> bool:
    return isinstance(x, int) and not isinstance(x, bool)


def is_num(x) -> bool:
    return isinstance(x, (int, float)) and not isinstance(x, bool)


def text(x):
    if x is None or x is ABSENT:
        return None
    if isinstance(x, str):
        return x
    if isinstance(x, bool):
        return "true" if x else "false"
    if isinstance(x, float) and x == int(x):
        return str(int(x))
    return json.dumps(x) if isinstance(x, (list, dict)) else str(x)


def day_first(s):
    if not isinstance(s, str) or not DAY_FIRST.match(s):
        return None
    d, m, y = (int(p) for p in s.split("/"))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def year_first(s):
    if not isinstance(s, str) or not YEAR_FIRST.match(s):
        return None
    y, m, d = (int(p) for p in s.split("-"))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def by_source(resp, source):
    return sorted((r for r in resp if r["source"] == source), key=lambda r: (r["run_id"], r["page"], r["response_id"]))


# --- search -----------------------------------------------------------------

def search_rules(rec) -> list[str]:
    get = rec.get if isinstance(rec, dict) else (lambda k, d=None: d)
    out = [f"missing_{k}" for k in ("jobId", "jobTitle", "employerName", "jobUrl") if get(k) is None]
    lo, hi = get("minimumSalary"), get("maximumSalary")
    if lo and hi and not (is_num(lo) and is_num(hi)):
        out.append("bad_salary")
    if day_first(get("date")) is None:
        out.append("bad_date")
    return out


def search_map(rec) -> dict:
    lo, hi = rec.get("minimumSalary"), rec.get("maximumSalary")
    salary = (lo + hi) / 2 if is_num(lo) and is_num(hi) and lo != 0 and hi != 0 else None
    day = day_first(rec.get("date"))
    return {"id": text(rec.get("jobId")), "job_title": text(rec.get("jobTitle")),
            "company_name": text(rec.get("employerName")), "job_url": text(rec.get("jobUrl")),
            "job_type": "Full-time", "region": "Europe", "salary": salary,
            "timestamp": dt.datetime(day.year, day.month, day.day) if day else None}


def search_run(r):
    """(reason or None, records) of one search response."""
    if r["status"] != 200:
        return "status", []
    body = parse(r["body"])
    if not isinstance(body, dict) or not isinstance(body.get("results"), list):
        return "body", []
    recs = body["results"]
    if any(search_rules(x) for x in recs):
        return "malformed", recs
    return None, recs


def search_upsert(resp, stored):
    table = {s["id"]: dict(s) for s in stored}
    report = {}
    for r in by_source(resp, "search"):
        reason, recs = search_run(r)
        if reason:
            report[r["run_id"]] = ("lost" if reason in ("status", "body") else "rejected", 0, 0, 0, 0)
            continue
        ins = upd = 0
        for x in recs:
            m = search_map(x)
            if m["id"] in table:
                upd += 1
            else:
                ins += 1
            table[m["id"]] = m
        report[r["run_id"]] = ("loaded", len(recs), ins, upd, 0)
    return table, report


def search_strict(resp, stored):
    table = {s["id"]: dict(s) for s in stored}
    accepted = []
    for r in by_source(resp, "search"):
        reason, recs = search_run(r)
        if reason:
            continue
        ids = [text(x.get("jobId")) for x in recs]
        if len(set(ids)) != len(ids) or any(i in table for i in ids):
            continue
        for x in recs:
            m = search_map(x)
            table[m["id"]] = m
        accepted.append(r["run_id"])
    return table, accepted


# --- feed -------------------------------------------------------------------

FEED_KEYS = ("title", "company_name", "job_type", "category", "url", "tags", "publication_date")


def feed_complete(x) -> bool:
    return (isinstance(x, dict) and is_int(x.get("id")) and all(k in x for k in FEED_KEYS)
            and isinstance(x["tags"], list) and all(isinstance(t, str) for t in x["tags"]))


def feed_map(x) -> dict:
    tags = x.get("tags")
    ok_tags = isinstance(tags, list) and all(isinstance(t, str) for t in tags)
    return {"id": x["id"], "title": text(x.get("title")), "company_name": text(x.get("company_name")),
            "job_type": text(x.get("job_type")), "category": text(x.get("category")), "url": text(x.get("url")),
            "tags": ",".join(tags) if ok_tags else None, "date_posted": text(x.get("publication_date")),
            "region": text(x["candidate_required_location"]) if "candidate_required_location" in x else "Unknown"}


def feed_load(resp, stored):
    table = {s["id"]: dict(s) for s in stored}
    first_run = {}
    report = {}
    for r in by_source(resp, "feed"):
        if r["status"] != 200:
            report[r["run_id"]] = ("skipped", 0, 0, 0, 0)
            continue
        body = parse(r["body"])
        if not isinstance(body, dict) or not isinstance(body.get("jobs"), list):
            report[r["run_id"]] = ("rejected", 0, 0, 0, 0)
            continue
        recs = body["jobs"]
        if any(not isinstance(x, dict) or not is_int(x.get("id")) for x in recs):
            report[r["run_id"]] = ("rejected", 0, 0, 0, 0)
            continue
        new, seen, ok = {}, set(), True
        for x in recs:
            if x["id"] in table or x["id"] in seen:
                continue
            seen.add(x["id"])
            if not feed_complete(x):
                ok = False
                break
            new[x["id"]] = feed_map(x)
        if not ok:
            report[r["run_id"]] = ("rejected", 0, 0, 0, 0)
            continue
        table.update(new)
        first_run.update({k: r["run_id"] for k in new})
        report[r["run_id"]] = ("loaded", len(recs), len(new), 0, len(recs) - len(new))
    return table, report, first_run


# --- paged ------------------------------------------------------------------

def paged_scan(resp):
    """run_id -> (stop_page, reason, [records of counted pages])."""
    runs = {}
    for r in by_source(resp, "paged"):
        runs.setdefault(r["run_id"], {}).setdefault(r["page"], r)
    out = {}
    for run, pages in runs.items():
        p, records = 1, []
        while True:
            if p not in pages:
                reason = "missing"
                break
            pg = pages[p]
            if pg["status"] != 200:
                reason = "status"
                break
            body = parse(pg["body"])
            if not isinstance(body, dict) or ("data" in body and body["data"] is not None
                                              and not isinstance(body["data"], list)):
                reason = "body"
                break
            data = body.get("data")
            if not data:
                reason = "empty"
                break
            records.extend(data)
            p += 1
        out[run] = (p, reason, records)
    return out


def paged_valid(x) -> bool:
    if not isinstance(x, dict):
        return False
    if any(x.get(k) is None for k in ("slug", "company_name", "title", "url")):
        return False
    if "tags" in x and not (isinstance(x["tags"], list) and all(isinstance(t, str) for t in x["tags"])):
        return False
    d = x.get("date_posted")
    return not d or year_first(d) is not None


def paged_map(x) -> dict:
    tags = x.get("tags", [])
    ok = isinstance(tags, list) and all(isinstance(t, str) for t in tags)
    d = x.get("date_posted")
    return {"slug": text(x.get("slug")), "company_name": text(x.get("company_name")), "title": text(x.get("title")),
            "description": text(x.get("description")), "category": text(x.get("category")),
            "tags": ",".join(tags) if ok else None, "job_type": text(x.get("job_type")),
            "location": text(x.get("location")), "remote": x.get("remote") if isinstance(x.get("remote"), bool) else None,
            "url": text(x.get("url")), "date_posted": year_first(d) if d else None, "salary": text(x.get("salary"))}


def paged_load(resp, stored, keep_partial=False):
    table = {s["slug"]: dict(s) for s in stored}
    order = []  # (run_id, slug) in insertion order
    report = {}
    for run, (stop, reason, recs) in sorted(paged_scan(resp).items()):
        if reason != "empty" and not keep_partial:
            report[run] = ("lost", 0, 0, 0, 0)
            continue
        new, ok = {}, True
        for x in recs:
            slug = x.get("slug") if isinstance(x, dict) else None
            if slug is not None and (slug in table or slug in new):
                continue
            if not paged_valid(x):
                ok = False
                break
            new[slug] = paged_map(x)
        if not ok:
            report[run] = ("rejected", 0, 0, 0, 0)
            continue
        for slug, m in new.items():
            table[slug] = m
            order.append((run, slug))
        report[run] = ("loaded", len(recs), len(new), 0, len(recs) - len(new))
    return table, report, order
