"""Plain-Python versions of the reading rules, used as brute-force checks of the Spark jobs."""

from __future__ import annotations

import json
import math
import re
from datetime import datetime, timedelta, timezone

LONG_MIN, LONG_MAX = -(2 ** 63), 2 ** 63 - 1


class _Dup(ValueError):
    pass


def _no_dups(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Dup("repeated key")
    return dict(pairs)


def _reject_constant(name):
    raise ValueError(name)


def read_object(text):
    """The text as a dict when it is one JSON object without repeated keys, else None."""
    if text is None:
        return None
    if isinstance(text, (bytes, bytearray)):
        text = bytes(text).decode("utf-8", errors="replace")
    try:
        value = json.loads(text, object_pairs_hook=_no_dups, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def as_text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def as_long(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v if LONG_MIN <= v <= LONG_MAX else None
    if isinstance(v, float) and math.isfinite(v) and v.is_integer():
        i = int(v)
        return i if LONG_MIN <= i <= LONG_MAX else None
    return None


def is_long(v):
    return as_long(v) is not None


def sub(obj, key):
    return obj.get(key) if isinstance(obj, dict) else None


def summary(row):
    """The common per-message projection of one device line."""
    m = read_object(row["value"])
    doc = sub(m, "Document")
    data = sub(doc, "data")
    return {
        "file_name": row["file_name"], "line_no": row["line_no"],
        "vid": as_text(sub(m, "VID")), "message_key": as_text(sub(m, "messageKey")),
        "ro_profil": as_text(sub(m, "ROProfil")), "evt_date_time": as_text(sub(m, "EvtDateTime")),
        "sid": as_long(sub(doc, "sID")), "msg_id": as_long(sub(doc, "msgID")),
        "resource": as_text(sub(doc, "resource")),
        "n_data": len(data) if isinstance(data, list) else None,
        "_m": m, "_data": data if isinstance(data, list) else None,
    }


_ZULU = re.compile(r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d+)?Z$")
_OFFSET = re.compile(r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})(\.\d+)?([+-])(\d{2}):(\d{2})$")


def event_instant(text):
    """EvtDateTime as an aware UTC datetime, or None."""
    if not isinstance(text, str):
        return None
    m = _ZULU.match(text)
    off = timedelta(0)
    if not m:
        m = _OFFSET.match(text)
        if not m:
            return None
        sign = 1 if m.group(8) == "+" else -1
        off = sign * timedelta(hours=int(m.group(9)), minutes=int(m.group(10)))
    y, mo, d, h, mi, s = (int(m.group(i)) for i in range(1, 7))
    frac = (m.group(7) or ".")[1:]
    micros = int((frac + "000000")[:6])
    try:
        base = datetime(y, mo, d, h, mi, s, micros, tzinfo=timezone.utc)
    except ValueError:
        return None
    return base - off


def payload_hit(data, uid, limit):
    if not isinstance(data, list):
        return False
    for e in data:
        if not isinstance(e, dict):
            continue
        if as_text(e.get("uid")) != uid:
            continue
        t = as_text(e.get("value"))
        if t is not None and re.fullmatch(r"[+-]?[0-9]+", t):
            n = int(t)
            if -(2 ** 31) <= n < 2 ** 31 and n > limit:
                return True
    return False


def is_str(v):
    return isinstance(v, str)


def device_errors(text):
    m = read_object(text)
    if m is None:
        return ["/"]
    errs = set()
    vid = m.get("VID")
    if not (is_str(vid) and len(vid) >= 2):
        errs.add("/VID")
    for k in ("messageKey", "ROProfil", "EvtDateTime"):
        if not is_str(m.get(k)):
            errs.add("/" + k)
    doc = m.get("Document")
    if not isinstance(doc, dict):
        errs.add("/Document")
    else:
        if not is_long(doc.get("sID")):
            errs.add("/Document/sID")
        if not is_long(doc.get("msgID")):
            errs.add("/Document/msgID")
        if not is_str(doc.get("resource")):
            errs.add("/Document/resource")
        data = doc.get("data")
        if not isinstance(data, list):
            errs.add("/Document/data")
        else:
            for i, e in enumerate(data):
                uid = e.get("uid") if isinstance(e, dict) else None
                val = e.get("value") if isinstance(e, dict) else None
                if not (is_str(uid) and len(uid) >= 2):
                    errs.add(f"/Document/data/{i}/uid")
                if not is_str(val):
                    errs.add(f"/Document/data/{i}/value")
    return sorted(errs)


# ---- shopper events -------------------------------------------------------------------------

import ipaddress


def parse_address(text):
    """(family, int) for IPv4/IPv6 text under the package's rules, else None."""
    if not isinstance(text, str) or "%" in text or text != text.strip() or not text:
        return None
    if re.fullmatch(r"\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}", text):
        parts = [int(p) for p in text.split(".")]
        if all(p <= 255 for p in parts):
            return ("ipv4", (parts[0] << 24) | (parts[1] << 16) | (parts[2] << 8) | parts[3])
        return None
    if ":" not in text:
        return None
    head, _, tail = text.rpartition(":")
    if "." in text:
        if not re.fullmatch(r"\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}", tail):
            return None
        v4 = parse_address(tail)
        if v4 is None:
            return None
        text = f"{head}:{v4[1] >> 16:x}:{v4[1] & 0xFFFF:x}"
    try:
        return ("ipv6", int(ipaddress.IPv6Address(text)))
    except ValueError:
        return None


def networks_table(geo_rows):
    """Dedupe networks: {(family, plen, start): (network, cc, country, city)}."""
    best = {}
    for r in geo_rows:
        net = r["network"]
        if not isinstance(net, str) or not re.fullmatch(r"[^/]+/\d{1,3}", net):
            continue
        addr_text, plen = net.split("/")
        addr = parse_address(addr_text)
        plen = int(plen)
        if addr is None:
            continue
        bits = 32 if addr[0] == "ipv4" else 128
        if plen > bits or addr[1] & ((1 << (bits - plen)) - 1):
            continue
        cc = r["country_code"].upper() if r["country_code"] is not None else None
        loc = (cc, r["country"], r["city"])
        key = (addr[0], plen, addr[1])
        order = tuple(x for v in loc for x in ((v is None), v or ""))
        cand = (order, net, loc)
        if key not in best or cand[:1] < best[key][:1]:
            best[key] = cand
    return {k: (v[1],) + v[2] for k, v in best.items()}


def most_specific(nets, addr):
    if addr is None:
        return None
    fam, value = addr
    bits = 32 if fam == "ipv4" else 128
    found = None
    for (f, plen, start), loc in nets.items():
        if f != fam:
            continue
        if (value >> (bits - plen)) == (start >> (bits - plen)) if plen else True:
            if found is None or plen > found[0]:
                found = (plen, loc)
    return found[1] if found else None


def lookup(nets, ip_text):
    addr = parse_address(ip_text)
    if addr is None:
        return ("invalid_ip", None, None, None)
    loc = most_specific(nets, addr)
    if loc is None or loc[1] is None:
        return ("ip_not_found", None, None, None)
    return ("found", loc[1], loc[2], loc[3])


def _string_field(obj, key):
    return isinstance(obj, dict) and isinstance(obj.get(key), str)


def typed_ok(m):
    s, p = m.get("shopper"), m.get("product")
    return (_string_field(m, "event") and _string_field(m, "timestamp") and isinstance(s, dict)
            and all(_string_field(s, k) for k in ("id", "name", "ipAddress"))
            and all(s.get(k) is None or isinstance(s.get(k), str) for k in ("country", "city"))
            and isinstance(p, dict) and _string_field(p, "sku") and _string_field(p, "name"))


def open_ok(m):
    return _string_field(m.get("shopper"), "ipAddress")


def enrich(value, nets, mode):
    raw = bytes(value).decode("utf-8", errors="replace") if value is not None else None
    m = read_object(raw)
    if m is None:
        err = "malformed_json"
    elif not (typed_ok(m) if mode == "typed" else open_ok(m)):
        err = "invalid_event"
    else:
        status, cc, country, city = lookup(nets, m["shopper"]["ipAddress"])
        err = None if status == "found" else status
    if err:
        return err, None, None, {"error": err, "raw": raw}
    if mode == "typed":
        s = m["shopper"]
        shopper = {"id": s["id"], "name": s["name"], "ipAddress": s["ipAddress"]}
        if country is not None:
            shopper["country"] = country
        if city is not None:
            shopper["city"] = city
        out = {"event": m["event"], "shopper": shopper,
               "product": {"sku": m["product"]["sku"], "name": m["product"]["name"]},
               "timestamp": m["timestamp"]}
    else:
        out = dict(m)
        out["shopper"] = dict(m["shopper"], country=country, city=city)
    return None, cc, city, out


def deep_merge(base, patch):
    out = dict(base)
    for k, v in patch.items():
        if isinstance(v, dict) and isinstance(out.get(k), dict):
            out[k] = deep_merge(out[k], v)
        else:
            out[k] = v
    return out


def flatten(nets):
    """Disjoint ranges with their most specific network, by brute force over boundaries."""
    out = []
    for fam, bits in (("ipv4", 32), ("ipv6", 128)):
        spans = [(start, start | ((1 << (bits - plen)) - 1), plen, loc)
                 for (f, plen, start), loc in nets.items() if f == fam]
        bounds = sorted({s for s, _, _, _ in spans} | {e + 1 for _, e, _, _ in spans})
        cur = None
        for i, b in enumerate(bounds):
            cover = [sp for sp in spans if sp[0] <= b <= sp[1]]
            best = max(cover, key=lambda sp: sp[2]) if cover else None
            end = bounds[i + 1] - 1 if i + 1 < len(bounds) else None
            if best is None:
                if cur:
                    out.append(cur)
                cur = None
                continue
            ident = (best[0], best[2])
            if cur and cur[4] == ident and cur[2] + 1 == b:
                cur = (cur[0], cur[1], end, cur[3], ident)
            else:
                if cur:
                    out.append(cur)
                cur = (fam, b, end, best[3], ident)
        if cur:
            out.append(cur)
    return [(f, a, b, loc) for f, a, b, loc, _ in out]


# ---- keyed event streams --------------------------------------------------------------------

_UTC = re.compile(r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(\.\d+)?Z?$")


def utc_instant(text):
    if not isinstance(text, str):
        return None
    m = _UTC.match(text)
    if not m:
        return None
    y, mo, d, h, mi, s = (int(m.group(i)) for i in range(1, 7))
    micros = int(((m.group(7) or ".")[1:] + "000000")[:6])
    try:
        return datetime(y, mo, d, h, mi, s, micros, tzinfo=timezone.utc)
    except ValueError:
        return None


def cart_event(r):
    m = read_object(bytes(r["value"]).decode("utf-8", "replace") if r["value"] is not None else None)
    if m is None or not isinstance(m.get("shopperId"), str) or not isinstance(m.get("event"), str):
        return None
    t = utc_instant(m.get("timestamp"))
    if t is None:
        return None
    items = m.get("items")
    items = [i for i in items if isinstance(i, str)] if isinstance(items, list) else []
    return {"partition": r["partition"], "offset": r["offset"], "event": m["event"],
            "shopper_id": m["shopperId"], "items": items, "event_time": t}


def visits(events, key, order, gap):
    """Group events per key into visits split by gaps > gap (timedelta)."""
    by = {}
    for e in events:
        by.setdefault(key(e), []).append(e)
    for k, es in by.items():
        es.sort(key=order)
        cur = [es[0]]
        for prev, e in zip(es, es[1:]):
            if order(e)[0] - order(prev)[0] > gap:
                yield k, cur
                cur = []
            cur.append(e)
        yield k, cur


def abandoned(events, gap_s=10):
    out = []
    for k, vs in visits(events, lambda e: e["shopper_id"],
                        lambda e: (e["event_time"], e["partition"], e["offset"]), timedelta(seconds=gap_s)):
        cart = []
        for e in vs:
            if e["event"] == "SHOPPER_ADDED_ITEM_TO_CART":
                cart.extend(e["items"])
            elif e["event"] == "SHOPPER_PLACED_ORDER":
                cart = []
        if cart:
            out.append((k, vs[-1]["event_time"] + timedelta(seconds=gap_s), "SHOPPER_ABANDONED_CART", tuple(cart)))
    return out


def java_space_split(line):
    if line == "":
        return [""]
    parts = line.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def word_sessions(lines, gap_s=10):
    events = [(w, r["timestamp"]) for r in lines for w in java_space_split(r["value"])]
    out = []
    for k, vs in visits(events, lambda e: e[0], lambda e: (e[1],), timedelta(seconds=gap_s)):
        first, last = vs[0][1], vs[-1][1]
        ms = lambda t: int(t.timestamp() * 1000 // 1) if False else (int(t.timestamp()) * 1000 + t.microsecond // 1000)
        out.append((k, first, ms(last) - ms(first), len(vs), True))
    return out


def readings_by_station(rows_):
    by = {}
    for r in rows_:
        if r["pressure"] is None or r["temp"] is None:
            continue
        by.setdefault(r["stationId"], []).append((r["timestamp"], r["pressure"], r["temp"]))
    for v in by.values():
        v.sort()
    return by


def count_windows(rows_, keep, size=10, gap_s=30):
    out = []
    for st, rs in readings_by_station(rows_).items():
        runs, cur = [], [rs[0]]
        for p, r in zip(rs, rs[1:]):
            if r[0] - p[0] > timedelta(seconds=gap_s):
                runs.append(cur)
                cur = []
            cur.append(r)
        runs.append(cur)
        for run in runs:
            for k in range(size, len(run) + 1):
                w = run[k - size:k] if keep == "last" else run[:size]
                out.append((st, w[0][0], w[-1][0], sum(x[1] for x in w) / size, sum(x[2] for x in w) / size))
    return out


def warmup(rows_, size=10, min_count=3):
    out = []
    epoch = datetime(1970, 1, 1, tzinfo=timezone.utc)
    for st, rs in readings_by_station(rows_).items():
        for k in range(1, len(rs) + 1):
            if k < min_count:
                out.append((st, epoch, epoch, 0.0, 0.0))
            else:
                w = rs[:min(k, size)]
                out.append((st, w[0][0], w[-1][0], sum(x[1] for x in w) / len(w), sum(x[2] for x in w) / len(w)))
    return out
