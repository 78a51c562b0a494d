"""A literal, row-by-row model of the courier flow, for checking the set-based jobs.

Runs are applied one at a time exactly as a loader looping over records would: delete
the window, skip unknown couriers, upsert per record, reload the fact from all of
staging, and upsert the ledger computed over the whole fact. Only for small inputs.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

TS = re.compile(r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$")
FIELDS = ["order_id", "order_ts", "delivery_id", "courier_id", "address", "delivery_ts", "rate", "sum", "tip_sum"]


def parse_ts(text):
    if not isinstance(text, str):
        return None
    m = TS.match(text)
    if not m:
        return None
    frac = (m.group(3) or ".")[1:].ljust(6, "0")
    try:
        return dt.datetime.strptime(f"{m.group(1)} {m.group(2)}.{frac}", "%Y-%m-%d %H:%M:%S.%f")
    except ValueError:
        return None


def parse_money(value):
    if isinstance(value, bool) or value is None:
        return None, None
    try:
        raw = Decimal(value.strip()) if isinstance(value, str) else Decimal(str(value))
    except (InvalidOperation, ValueError):
        return None, None
    if not raw.is_finite():
        return None, None
    rounded = raw.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return (rounded if abs(raw) < Decimal(10) ** 12 else None), raw


def parse_rate(value):
    if isinstance(value, bool):
        return None
    if isinstance(value, int):
        return value if -2 ** 31 <= value < 2 ** 31 else None
    if isinstance(value, str) and re.fullmatch(r"\s*[+-]?\d+\s*", value):
        v = int(value)
        return v if -2 ** 31 <= v < 2 ** 31 else None
    return None


def type_payload(data: str) -> dict:
    try:
        obj = json.loads(data, parse_float=Decimal)
    except (ValueError, TypeError):
        obj = None
    if not isinstance(obj, dict):
        return {f: None for f in FIELDS} | {"corrupt": True}
    s = {f: obj.get(f) if isinstance(obj.get(f), str) else None for f in ("order_id", "delivery_id", "courier_id", "address")}
    return s | {
        "order_ts": parse_ts(obj.get("order_ts")),
        "delivery_ts": parse_ts(obj.get("delivery_ts")),
        "rate": parse_rate(obj.get("rate")),
        "sum": parse_money(obj.get("sum"))[0],
        "tip_sum": parse_money(obj.get("tip_sum"))[0],
        "corrupt": False,
    }


def page_objects(pages):
    """(fetched_at, page_offset, pos, object) for each object of each parseable page."""
    out = []
    for p in pages:
        try:
            items = json.loads(p["body"])
        except ValueError:
            continue
        if not isinstance(items, list):
            continue
        for pos, obj in enumerate(items):
            if isinstance(obj, dict):
                out.append((p["fetched_at"], p["page_offset"], pos, obj))
    return out


def band_and_reward(total: Decimal, rs: int, rn: int):
    bands = [(Decimal("4.9"), 4, Decimal("0.10"), 200), (Decimal("4.5"), 3, Decimal("0.08"), 175),
             (Decimal("4"), 2, Decimal("0.07"), 150)]
    for edge, band, share, floor in bands:
        if Decimal(rs) >= edge * rn:
            return band, max(total * share, Decimal(floor))
    return 1, max(total * Decimal("0.05"), Decimal(100))


def money(x: Decimal) -> Decimal:
    return x.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def ledger_of(fact: dict, dim: dict) -> dict:
    groups = {}
    for row in fact.values():
        key = (row["courier_key"], row["order_ts"].year, row["order_ts"].month)
        g = groups.setdefault(key, {"orders": 0, "total": Decimal(0), "tips": Decimal(0), "rs": 0, "rn": 0})
        g["orders"] += 1
        g["total"] += row["sum"]
        g["tips"] += row["tip_sum"]
        g["rs"] += row["rate"]
        g["rn"] += 1
    out = {}
    for key, g in groups.items():
        cid, name = dim[key[0]]
        _band, reward = band_and_reward(g["total"], g["rs"], g["rn"])
        out[key] = {
            "courier_id": cid, "courier_name": name, "orders_count": g["orders"], "orders_total_sum": money(g["total"]),
            "rate_avg": Decimal((200 * g["rs"] + g["rn"]) // (2 * g["rn"])) / 100,
            "order_processing_fee": money(g["total"] * Decimal("0.25")), "courier_order_sum": money(g["total"]),
            "courier_tips_sum": money(g["tips"]), "courier_reward_sum": money(reward),
        }
    return out


def run_flow(feed_rows, page_rows, after_run=None):
    """Apply every run in order; returns (staging, fact, ledger, counts) after the last run.

    ``after_run`` is called with each run's time and its stored layers.
    """
    objects = page_objects(page_rows)
    records = {}
    copies = {}
    for r in feed_rows:
        key = (r["slice_id"], r["page_offset"], r["page_pos"])
        records.setdefault(key, r)
        copies[key] = copies.get(key, 0) + 1
    runs = {}
    for r in records.values():
        runs[r["run_ts"]] = min(runs.get(r["run_ts"], r["window_from"]), r["window_from"])
    staging, fact, ledger, dim, counts = {}, {}, {}, {}, {}
    for rt in sorted(runs):
        wf = runs[rt]
        visible = [o for o in objects if o[0] <= rt]
        known = {o[3].get("_id") for o in visible if isinstance(o[3].get("_id"), str)}
        named = {}
        for fetched, offset, pos, obj in sorted(visible, key=lambda o: (o[0], o[1], o[2])):
            if isinstance(obj.get("_id"), str) and isinstance(obj.get("name"), str):
                named[obj["_id"]] = obj["name"]
        next_id = max((v[0] for v in dim.values()), default=0) + 1
        for cid in sorted(c for c in named if c not in dim):
            dim[cid] = (next_id, named[cid])
            next_id += 1
        for cid in dim:
            dim[cid] = (dim[cid][0], named[cid])
        before = set(staging)
        deleted = [d for d, (data, ts) in staging.items() if ts is not None and wf <= ts <= rt]
        for d in deleted:
            del staging[d]
        run_records = sorted((k for k, r in records.items() if r["run_ts"] == rt))
        q = s = 0
        upserts = {}
        for k in run_records:
            t = type_payload(records[k]["data"])
            if t["corrupt"] or t["delivery_id"] is None or t["courier_id"] is None:
                q += 1
                continue
            if t["courier_id"] not in known:
                s += 1
                continue
            upserts[t["delivery_id"]] = (records[k]["data"], t["delivery_ts"])
        staging.update(upserts)
        counts[rt] = {"fetched": len(run_records), "repeated": sum(copies[k] - 1 for k in run_records), "quarantined": q,
                      "skipped": s, "deleted": len(deleted), "upserted": len(upserts),
                      "inserted": len([d for d in upserts if d not in before])}
        per_order = {}
        for d, (data, _ts) in staging.items():
            t = type_payload(data)
            if t["corrupt"] or any(t[f] is None for f in FIELDS) or t["sum"] < 0 or t["tip_sum"] < 0:
                continue
            if t["courier_id"] not in dim:
                continue
            cur = per_order.get(t["order_id"])
            if cur is None or (t["delivery_ts"], t["delivery_id"]) > (cur["delivery_ts"], cur["delivery_id"]):
                per_order[t["order_id"]] = t
        for o, t in per_order.items():
            fact[o] = t | {"courier_key": t["courier_id"]}
        ledger.update(ledger_of(fact, dim))
        if after_run:
            after_run(rt, {"staged_couriers": len(known), "staged_deliveries": len(staging), "dim_couriers": len(dim), "fact_deliveries": len(fact)},
                      dict(ledger))
    return staging, fact, ledger, counts, dim


def stage_couriers(page_rows):
    """Staged couriers after applying fetches in order: {_id: (id, object)}."""
    staged = {}
    by_fetch = {}
    for fetched, offset, pos, obj in page_objects(page_rows):
        by_fetch.setdefault(fetched, []).append((offset, pos, obj))
    for fetched in sorted(by_fetch):
        last = {}
        for offset, pos, obj in sorted(by_fetch[fetched], key=lambda x: (x[0], x[1])):
            if isinstance(obj.get("_id"), str):
                last[obj["_id"]] = obj
        next_id = max((v[0] for v in staged.values()), default=0) + 1
        for cid in sorted(last):
            if cid in staged:
                staged[cid] = (staged[cid][0], last[cid])
            else:
                staged[cid] = (next_id, last[cid])
                next_id += 1
    return staged


def stage_deliveries_without_deletes(feed_rows, page_rows):
    """Staging after every run's upserts with no window delete: {delivery_id: (id, data)}."""
    objects = page_objects(page_rows)
    records = {}
    for r in feed_rows:
        records.setdefault((r["slice_id"], r["page_offset"], r["page_pos"]), r)
    staged = {}
    for rt in sorted({r["run_ts"] for r in records.values()}):
        known = {o[3].get("_id") for o in objects if o[0] <= rt and isinstance(o[3].get("_id"), str)}
        last = {}
        for k in sorted(k for k, r in records.items() if r["run_ts"] == rt):
            t = type_payload(records[k]["data"])
            if t["corrupt"] or t["delivery_id"] is None or t["courier_id"] is None or t["courier_id"] not in known:
                continue
            last[t["delivery_id"]] = records[k]["data"]
        next_id = max((v[0] for v in staged.values()), default=0) + 1
        for d in sorted(last):
            if d in staged:
                staged[d] = (staged[d][0], last[d])
            else:
                staged[d] = (next_id, last[d])
                next_id += 1
    return staged
