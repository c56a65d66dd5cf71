"""Plain-Python versions of the jobs, row by row, used as test oracles.

They follow the written rules directly (Python's json module for strict
parsing, sorted lists for "last" and "as of") and share no code with the
Spark jobs.
"""

from __future__ import annotations

import bisect
import json
import math
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pandas as pd

REQUIRED = {
    "transaction": ("transaction_total_amount", "transaction_hash", "transaction_timestamp"),
    "rate": ("rate", "timestamp"),
    "block": ("block_reward", "block_found_by", "block_timestamp"),
}
NUMBER = {"transaction": "transaction_total_amount", "rate": "rate", "block": "block_reward"}
TABLES = {"transaction": "tx_feed", "rate": "rate_feed", "block": "block_feed"}
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def _reject_constant(name):
    raise ValueError(name)


_DECODER = json.JSONDecoder(parse_constant=_reject_constant)


def parse_strict(text):
    """The first JSON value of ``text`` if it is an object, else None."""
    if text is None:
        return None
    s = text.lstrip(" \t\r\n")
    if not s:
        return None
    try:
        obj, _ = _DECODER.raw_decode(s)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def as_text(v):
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return str(v)
    return json.dumps(v, separators=(",", ":"))


def classify(feed, value):
    """(reason or None, obj)."""
    obj = parse_strict(value)
    if obj is None:
        return "malformed", None
    if any(k not in obj for k in REQUIRED[feed]):
        return "missing_key", obj
    n = obj[NUMBER[feed]]
    if isinstance(n, bool) or not isinstance(n, (int, float)) or math.isinf(float(n)):
        return "bad_number", obj
    if feed == "transaction" and abs(float(n)) >= 1e10:
        return "bad_number", obj
    return None, obj


def load(base, feed):
    df = pd.read_parquet(f"{base}/{TABLES[feed]}.parquet")
    df = df.drop_duplicates(subset=["partition_id", "seq"])
    df["arrival_ts"] = pd.to_datetime(df["arrival_ts"], utc=True)
    return df


def records(base, feed):
    """Distinct records as dicts with arrival_ts as aware datetimes."""
    out = []
    for r in load(base, feed).itertuples(index=False):
        out.append({"partition_id": int(r.partition_id), "seq": int(r.seq),
                    "arrival_ts": r.arrival_ts.to_pydatetime(),
                    "value": None if r.value is None else str(r.value)})
    return out


def decoded(base, feed):
    rows, rejects = [], []
    for rec in records(base, feed):
        reason, obj = classify(feed, rec["value"])
        if reason:
            rejects.append({"feed": feed, "partition_id": rec["partition_id"], "seq": rec["seq"],
                            "value": rec["value"], "reason": reason})
            continue
        row = {k: rec[k] for k in ("partition_id", "seq", "arrival_ts")}
        if feed == "transaction":
            row.update(transaction_total_amount=float(obj["transaction_total_amount"]),
                       transaction_hash=as_text(obj["transaction_hash"]),
                       transaction_timestamp=as_text(obj["transaction_timestamp"]))
        elif feed == "rate":
            row.update(rate=float(obj["rate"]), timestamp=as_text(obj["timestamp"]))
        else:
            row.update(foundBy=as_text(obj["block_found_by"]),
                       block_timestamp=as_text(obj["block_timestamp"]),
                       block_reward=float(obj["block_reward"]),
                       block_hash=as_text(obj.get("block_hash")))
        rows.append(row)
    return rows, rejects


def ord_key(r):
    return (r["arrival_ts"], r["partition_id"], r["seq"])


def floor_window(ts, seconds=300):
    micros = (ts - EPOCH) // timedelta(microseconds=1)
    return EPOCH + timedelta(microseconds=micros - micros % (seconds * 1_000_000))


def transaction_stats(tx, rates, length=300, slide=None):
    """The windowed statistics, keyed by window start."""
    slide = slide or length

    def starts(ts):
        last = floor_window(ts, slide)
        out = []
        s = last
        while s > ts - timedelta(seconds=length):
            out.append(s)
            s -= timedelta(seconds=slide)
        return out

    win_tx, win_rate = defaultdict(list), defaultdict(list)
    for r in tx:
        for s in starts(r["arrival_ts"]):
            win_tx[s].append(r)
    for r in rates:
        for s in starts(r["arrival_ts"]):
            win_rate[s].append(r)
    out = {}
    for w in set(win_tx) | set(win_rate):
        rows = sorted(win_tx.get(w, []), key=ord_key)
        rate = sorted(win_rate.get(w, []), key=ord_key)[-1]["rate"] if w in win_rate else 0.0
        last = {}
        for r in rows:
            last[r["transaction_hash"]] = r["transaction_total_amount"]
        total = math.fsum(last.values()) if last else 0.0
        top = max(max(last.values()), 0.0) if last else 0.0
        out[w] = {"max_amount": top, "max_amount_euro": top * rate,
                  "transaction_total_amount": total,
                  "transaction_total_amount_euro": total * rate,
                  "nb_transaction": len(rows),
                  "transaction_timestamp": rows[-1]["transaction_timestamp"] if rows else ""}
    return out


def asof_rate(targets, rates):
    """Rate of the last rate (by order) with arrival_ts <= each target's, else 0."""
    rs = sorted(rates, key=ord_key)
    times = [r["arrival_ts"] for r in rs]
    out = {}
    for t in targets:
        i = bisect.bisect_right(times, t["arrival_ts"])
        out[(t["partition_id"], t["seq"])] = rs[i - 1]["rate"] if i else 0.0
    return out


def day_of(ts):
    return ts.astimezone(timezone.utc).date()


def hour_of(ts):
    return floor_window(ts, 3600)


def normal(text):
    return None if text is None else text.strip().lower()


def block_dedup(blocks):
    by_hash = defaultdict(list)
    out = []
    for b in blocks:
        if b["block_hash"] is None:
            out.append(dict(b, announcements=1))
        else:
            by_hash[b["block_hash"]].append(b)
    for rows in by_hash.values():
        first = min(rows, key=ord_key)
        out.append(dict(first, announcements=len(rows)))
    return out


def previous_arrival(rows):
    s = sorted(rows, key=ord_key)
    return {(r["partition_id"], r["seq"]): (s[i - 1]["arrival_ts"] if i else None)
            for i, r in enumerate(s)}


def late_arrivals(recs):
    out = {}
    by_part = defaultdict(list)
    for r in recs:
        by_part[r["partition_id"]].append(r)
    for part, rows in by_part.items():
        rows.sort(key=lambda r: r["seq"])
        best = None
        for r in rows:
            if best is not None and r["arrival_ts"] < best:
                out[(part, r["seq"])] = (best - r["arrival_ts"]).total_seconds()
            best = r["arrival_ts"] if best is None else max(best, r["arrival_ts"])
    return out


def offset_gaps(recs):
    out = set()
    by_part = defaultdict(set)
    for r in recs:
        by_part[r["partition_id"]].add(r["seq"])
    for part, seqs in by_part.items():
        s = sorted(seqs)
        for a, b in zip(s, s[1:]):
            if b - a > 1:
                out.add((part, a + 1, b - 1, b - a - 1))
    return out


def sessions(tx, gap=600):
    s = sorted(tx, key=lambda r: r["arrival_ts"])
    out = []
    cur = None
    for r in s:
        if cur is None or (r["arrival_ts"] - cur["last"]).total_seconds() >= gap:
            cur = {"start": r["arrival_ts"], "last": r["arrival_ts"], "n": 0, "hashes": set()}
            out.append(cur)
        cur["last"] = r["arrival_ts"]
        cur["n"] += 1
        if r["transaction_hash"] is not None:
            cur["hashes"].add(r["transaction_hash"])
    return {c["start"]: (c["last"] + timedelta(seconds=gap), c["n"], len(c["hashes"])) for c in out}


def rate_outages(rates, limit=900):
    s = sorted(rates, key=ord_key)
    return {a["arrival_ts"]: (b["arrival_ts"], (b["arrival_ts"] - a["arrival_ts"]).total_seconds())
            for a, b in zip(s, s[1:]) if (b["arrival_ts"] - a["arrival_ts"]).total_seconds() > limit}
