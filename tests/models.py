"""Row-at-a-time Python models of the landing and merge rules, for tests.

They read the small sample tables with pandas and apply each rule record by
record, in arrival order, the way a sequential client would.
"""

from __future__ import annotations

import decimal
import json
import os

import pandas as pd

Q9 = decimal.Decimal("0.000000001")


def table(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(data_dir, f"{name}.parquet"))


def responses(data_dir: str, feed: str) -> list[dict]:
    raw = table(data_dir, "api_responses")
    raw = raw[raw.feed == feed]
    best: dict = {}
    for r in raw.to_dict("records"):
        k = (r["run_id"], r["request_seq"])
        if k not in best or r["fetched_at"] < best[k]["fetched_at"]:
            best[k] = r
    return list(best.values())


def parse_array(body):
    """The list of objects in a body, or None if the body is anything else."""
    if body is None:
        return None
    try:
        v = json.loads(body, parse_float=decimal.Decimal)
    except ValueError:
        return None
    if not isinstance(v, list) or not all(isinstance(x, dict) for x in v):
        return None
    return v


def money(v):
    if v is None:
        return None
    return decimal.Decimal(str(v)).quantize(Q9)


def activity_pages(data_dir: str, page_size: int = 500, max_offset: int = 10_000):
    """Kept activity records per request, in order, with their page offset."""
    groups: dict = {}
    for r in responses(data_dir, "activity"):
        if r["page_offset"] <= max_offset:
            groups.setdefault((r["run_id"], r["request_key"]), []).append(r)
    out = []
    for (run, key), pages in groups.items():
        idx = 0
        for p in sorted(pages, key=lambda r: (r["page_offset"], r["request_seq"])):
            recs = parse_array(p["body"]) if p["ok"] else None
            if recs is None:
                break
            for pos, rec in enumerate(recs):
                out.append(dict(run_id=run, request_key=key, record_index=idx,
                                page_offset=p["page_offset"], request_seq=p["request_seq"],
                                position=pos, rec=rec))
                idx += 1
            if len(recs) < page_size:
                break
    return out


def sale_outcomes(data_dir: str):
    """(run_id, request_seq, position, outcome) for every landed sale record."""
    stored = table(data_dir, "nft_activity")
    stored = stored[stored.type == "buyNow"]
    held = dict(zip(stored.signature, stored.nft_symbol))
    catalog = set(table(data_dir, "nfts").nft_symbol.dropna())
    recs = [r for r in activity_pages(data_dir) if r["rec"].get("type") == "buyNow"]
    recs.sort(key=lambda r: (r["run_id"], r["request_seq"], r["position"]))
    out = set()
    for r in recs:
        sig, sym = r["rec"].get("signature"), r["rec"].get("collection")
        if sig is None or sym is None or sym not in catalog:
            o = "rejected"
        elif sig in held:
            o = "repeat" if held[sig] == sym else "conflict"
        else:
            o = "inserted"
            held[sig] = sym
        out.add((r["run_id"], r["request_seq"], r["position"], o))
    return out


def twitter_registrations(data_dir: str):
    """(twitter_id, nft_symbol, remote_id) of accounts a sequential client creates."""
    stored = table(data_dir, "twitter")
    syms = set(stored.nft_symbol.dropna())
    rids = set(stored.remote_id.dropna())
    next_id = int(stored.twitter_id.max())
    out = set()
    for r in sorted(responses(data_dir, "twitter"), key=lambda r: (r["run_id"], r["request_seq"])):
        recs = parse_array(r["body"]) if r["ok"] else None
        if not recs or r["request_key"] is None:
            continue
        rid = recs[0].get("id")
        rid = None if rid is None else str(rid)
        if r["request_key"] in syms or (rid is not None and rid in rids):
            continue
        next_id += 1
        out.add((next_id, r["request_key"], rid))
        syms.add(r["request_key"])
        if rid is not None:
            rids.add(rid)
    return out


def clusters(data_dir: str):
    """nft_symbol -> (smallest symbol of its component, component size)."""
    nfts = table(data_dir, "nfts")
    syms = sorted(set(nfts.nft_symbol.dropna()))
    parent = {s: s for s in syms}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    groups: dict = {}
    for r in nfts.dropna(subset=["nft_symbol"]).to_dict("records"):
        for col in ("discord", "twitter"):
            u = r[col]
            if u is not None and u not in ("", "undefined"):
                groups.setdefault((col, u), []).append(r["nft_symbol"])
    for name, col in (("discord_nfts", "discord_id"), ("twitter_nfts", "twitter_id")):
        b = table(data_dir, name)
        for r in b.to_dict("records"):
            if r["nft_symbol"] in parent and r[col] is not None:
                groups.setdefault((name, r[col]), []).append(r["nft_symbol"])
    for members in groups.values():
        for m in members[1:]:
            union(members[0], m)
    roots = {s: find(s) for s in syms}
    size: dict = {}
    for r in roots.values():
        size[r] = size.get(r, 0) + 1
    return {s: (roots[s], size[roots[s]]) for s in syms}


def _iso(text):
    import datetime as dt
    if not text:
        return None
    try:
        v = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None
    if v.tzinfo is None:
        v = v.replace(tzinfo=dt.timezone.utc)
    return v


def catalog_records(data_dir: str) -> list[dict]:
    """Catalog records of the landing in merge order, as a sequential client reads them."""
    out = []
    rank = {"drops": 0, "launchpad": 1, "collections": 2}
    for feed in ("drops", "launchpad"):
        for r in responses(data_dir, feed):
            recs = parse_array(r["body"]) if r["ok"] else None
            for pos, rec in enumerate(recs or []):
                if feed == "drops":
                    links = rec.get("links") if isinstance(rec.get("links"), dict) else {}
                    assets = rec.get("assets") if isinstance(rec.get("assets"), dict) else {}
                    row = dict(nft_symbol=rec.get("symbol"), name=rec.get("name"),
                               description=rec.get("description"),
                               image=assets.get("profileImage"),
                               twitter=links.get("twitter") or None,
                               discord=links.get("discord") or None, mint_size=None,
                               mint_price=None, mint_date=_iso(rec.get("launchDate")))
                else:
                    row = dict(nft_symbol=rec.get("symbol"), name=rec.get("name"),
                               description=rec.get("description"), image=rec.get("image"),
                               twitter=None, discord=None, mint_size=rec.get("size"),
                               mint_price=money(rec.get("price")),
                               mint_date=_iso(rec.get("launchDatetime")))
                out.append(((r["run_id"], rank[feed], r["request_seq"], pos), feed, row))
    runs: dict = {}
    for r in responses(data_dir, "collections"):
        runs.setdefault(r["run_id"], []).append(r)
    for run, pages in runs.items():
        for p in sorted(pages, key=lambda r: (r["page_offset"], r["request_seq"])):
            recs = parse_array(p["body"]) if p["ok"] else None
            if recs is None:
                break
            for pos, rec in enumerate(recs):
                row = dict(nft_symbol=rec.get("symbol"), name=rec.get("name"),
                           description=rec.get("description"), image=rec.get("image"),
                           twitter=rec.get("twitter") or None,
                           discord=rec.get("discord") or None,
                           mint_size=None, mint_price=None, mint_date=None)
                out.append(((run, 2, p["request_seq"], pos), "collections", row))
            if len(recs) < 200:
                break
    out.sort(key=lambda x: x[0])
    return [(i + 1, feed, row) for i, (_, feed, row) in enumerate(out)]


FILL = ("mint_size", "mint_price", "mint_date", "twitter", "discord")


def catalog_merge(data_dir: str):
    """(final rows by symbol, refused (precedence, reason)) of a sequential upsert."""
    stored = table(data_dir, "nfts")
    state = {}
    for r in stored.to_dict("records"):
        if r["nft_symbol"] is not None:
            state[r["nft_symbol"]] = {k: r[k] for k in ("nft_id", "name") + FILL}
    next_id = int(stored.nft_id.max())
    refused = set()
    for prec, feed, rec in catalog_records(data_dir):
        sym = rec["nft_symbol"]
        if not sym:
            refused.add((prec, "null_symbol"))
            continue
        if sym not in state:
            next_id += 1
            state[sym] = dict(nft_id=next_id, name=rec["name"], **{k: rec[k] for k in FILL})
            continue
        cur = state[sym]
        if rec["name"] is None or cur["name"] is None or rec["name"] != cur["name"]:
            refused.add((prec, "name_mismatch"))
            continue
        for k in FILL:
            if _missing(cur[k]) and rec[k] is not None:
                cur[k] = rec[k]
    return state, refused


def _missing(v) -> bool:
    if v is None:
        return True
    try:
        return bool(pd.isna(v))
    except (TypeError, ValueError):
        return False


def _parse_object(body):
    if body is None:
        return None
    try:
        v = json.loads(body, parse_float=decimal.Decimal)
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def _whole(v):
    if v is None:
        return None
    s = str(v)
    return int(s) if s.isdigit() and int(s) < 2 ** 63 else None


def discord_outcomes(data_dir: str):
    """New accounts (id, symbol, guild_id) and symbols with any failure."""
    stored = table(data_dir, "discord")
    owners = set(stored.nft_symbol.dropna())
    counts = stored.nft_symbol.value_counts()
    multi = set(counts[counts >= 2].index)
    next_id = int(stored.discord_id.max())
    created, failed = set(), set()
    for r in sorted(responses(data_dir, "discord"), key=lambda r: (r["run_id"], r["request_seq"])):
        sym = r["request_key"]
        obj = _parse_object(r["body"]) if r["ok"] else None
        guild = obj.get("guild") if obj else None
        gid = _whole(guild.get("id")) if isinstance(guild, dict) else None
        if gid is None or sym in multi:
            failed.add(sym)
        if gid is not None and sym is not None and sym not in owners:
            next_id += 1
            created.add((next_id, sym, gid))
            owners.add(sym)
    return created, failed


def new_sale_ids(data_dir: str) -> dict:
    """signature -> activity_id of keys a sequential store inserts."""
    stored = table(data_dir, "nft_activity")
    next_id = int(stored.activity_id.max())
    held = set(stored[stored.type == "buyNow"].signature)
    catalog = set(table(data_dir, "nfts").nft_symbol.dropna())
    recs = [r for r in activity_pages(data_dir) if r["rec"].get("type") == "buyNow"]
    recs.sort(key=lambda r: (r["run_id"], r["request_seq"], r["position"]))
    out = {}
    for r in recs:
        sig, sym = r["rec"].get("signature"), r["rec"].get("collection")
        if sig is None or sym is None or sym not in catalog or sig in held:
            continue
        held.add(sig)
        next_id += 1
        out[sig] = next_id
    return out
