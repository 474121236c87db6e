"""Plain-Python expected rows for the ingestion jobs, parsed with ``json``."""

from __future__ import annotations

import json
import re
from datetime import datetime, timedelta, timezone
from decimal import Decimal, InvalidOperation

from quantlake.schemas import (BALANCE_FIELD_MAP, FUNDAMENTAL_FIELD_MAP, FUNDAMENTAL_FIELDS,
                               POSITION_FIELD_MAP, QUOTE_FIELD_MAP, QUOTE_FIELDS)

EPOCH = datetime(1970, 1, 1)


def loads(body):
    try:
        return json.loads(body)
    except (TypeError, ValueError):
        return None


def text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    return json.dumps(v)


def dbl(v):
    try:
        return None if v is None or isinstance(v, bool) else float(v)
    except (TypeError, ValueError):
        return None


def whole(v):
    if v is None or isinstance(v, bool):
        return None
    try:
        d = Decimal(str(v))
    except InvalidOperation:
        return None
    if not d.is_finite() or d != d.to_integral_value():
        return None
    return int(d)


def dec(v):
    if v is None or isinstance(v, bool):
        return None
    try:
        return Decimal(str(v)).quantize(Decimal("1e-10"))
    except InvalidOperation:
        return None


def boolean(v):
    t = text(v)
    return {"true": True, "false": False}.get(t.lower()) if t is not None else None


def millis(v):
    n = whole(v) if not isinstance(v, str) else whole(v.strip()) if v.strip() else None
    return None if n is None else EPOCH + timedelta(milliseconds=n)


def instant(v):
    if not isinstance(v, str) or not v.strip():
        return None
    s = v.strip()
    s = re.sub(r"([+-]\d{2})(\d{2})$", r"\1:\2", s)
    if s.endswith("Z"):
        s = s[:-1] + "+00:00"
    try:
        t = datetime.fromisoformat(s)
    except ValueError:
        return None
    if t.tzinfo is not None:
        t = t.astimezone(timezone.utc).replace(tzinfo=None)
    return t


def _typed(v, type_name, time=instant):
    return {"double": dbl, "bigint": whole, "int": whole, "timestamp": time}.get(
        type_name, text)(v)


def landings(rows, dataset):
    for r in rows:
        if r["dataset"] == dataset:
            doc = loads(r["body"])
            if doc is not None:
                yield r, doc


def instruments(rows):
    out = []
    for r, doc in landings(rows, "instruments"):
        for i, it in enumerate(doc.get("instruments") or []):
            if it.get("symbol") is None or it.get("assetType") is None:
                continue
            out.append((r["payload_id"], i, it.get("symbol"), it.get("assetType"), it.get("cusip"),
                        it.get("description"), it.get("exchange"), None, None, None, None, None,
                        r["fetched_at"], r["fetched_at"]))
    return out


def fundamentals(rows):
    types = dict(FUNDAMENTAL_FIELDS)
    out = []
    for r, doc in landings(rows, "fundamentals"):
        for i, it in enumerate(doc.get("instruments") or []):
            f = it.get("fundamental")
            if not isinstance(f, dict) or not f:
                continue
            out.append((r["payload_id"], i, it.get("symbol"), it.get("assetType"), r["fetched_at"],
                        *[_typed(f.get(k), types[n]) for k, n in FUNDAMENTAL_FIELD_MAP]))
    return out


def _quote_entries(rows):
    for r, doc in landings(rows, "quotes"):
        for key, v in doc.items():
            if isinstance(v, dict) and isinstance(v.get("quote"), dict):
                yield r, (v.get("symbol") if v.get("symbol") is not None else key), v


def quotes(rows):
    types = dict(QUOTE_FIELDS)
    keys = {n: k for k, n in QUOTE_FIELD_MAP}
    out = []
    for r, sym, v in _quote_entries(rows):
        q = v["quote"]
        out.append((r["payload_id"], sym, r["fetched_at"],
                    *[_typed(q.get(keys[n]), t, millis) for n, t in QUOTE_FIELDS]))
    return out


def quote_attributes(rows):
    return [(r["payload_id"], sym, text(v.get("assetMainType")), text(v.get("assetSubType")),
             text(v.get("quoteType")), whole(v.get("ssid")), boolean(v.get("realtime")),
             r["fetched_at"]) for r, sym, v in _quote_entries(rows)]


def candles(rows):
    out = []
    for r, doc in landings(rows, "candles"):
        p = r["request_params"] or {}
        ext = p.get("needExtendedHoursData") != "false"
        for i, c in enumerate(doc.get("candles") or []):
            out.append((r["payload_id"], i, doc.get("symbol"), p.get("frequencyType"),
                        whole(p.get("frequency")), millis(c.get("datetime")), dbl(c.get("open")),
                        dbl(c.get("high")), dbl(c.get("low")), dbl(c.get("close")),
                        whole(c.get("volume")), dbl(doc.get("previousClose")),
                        millis(doc.get("previousCloseDate")), ext, r["fetched_at"]))
    return out


def _hashes(rows):
    best = {}
    for r, doc in landings(rows, "account_numbers"):
        for n in doc:
            num = n.get("accountNumber")
            if num is None:
                continue
            k = (r["fetched_at"], r["payload_id"])
            if num not in best or k > best[num][0]:
                best[num] = (k, n.get("hashValue"))
    return {k: v[1] for k, v in best.items()}


def _flag(block, key):
    return bool(boolean(block.get(key)))


def accounts(rows):
    hashes = _hashes(rows)
    out = []
    for r, doc in landings(rows, "accounts"):
        for i, a in enumerate(doc):
            s = a.get("securitiesAccount") or {}
            out.append((r["payload_id"], i, s.get("accountNumber"), s.get("type"),
                        whole(s.get("roundTrips")), _flag(s, "isDayTrader"),
                        _flag(s, "isClosingOnlyRestricted"), _flag(s, "pfcbFlag"),
                        hashes.get(s.get("accountNumber")), r["fetched_at"]))
    return out


def positions(rows):
    out = []
    for r, doc in landings(rows, "accounts"):
        for ai, a in enumerate(doc):
            s = a.get("securitiesAccount") or {}
            for pi, p in enumerate(s.get("positions") or []):
                ins = p.get("instrument") or {}
                out.append((r["payload_id"], ai, pi, s.get("accountNumber"), r["fetched_at"],
                            ins.get("symbol"), ins.get("assetType"), ins.get("cusip"),
                            ins.get("description"), ins.get("type"),
                            *[dbl(p.get(k)) for k, _ in POSITION_FIELD_MAP]))
    return out


def _blocks(rows):
    names = [("initialBalances", "initial"), ("currentBalances", "current"),
             ("projectedBalances", "projected")]
    for r, doc in landings(rows, "accounts"):
        for a in doc:
            s = a.get("securitiesAccount") or {}
            for key, label in names:
                b = s.get(key)
                if isinstance(b, dict) and b:
                    yield r, s.get("accountNumber"), label, b


def _balance_value(name, v):
    return boolean(v) if name == "is_in_call" else dec(v)


def balances(rows):
    return [(r["payload_id"], num, label, r["fetched_at"],
             *[_balance_value(n, b.get(k)) for k, n in BALANCE_FIELD_MAP])
            for r, num, label, b in _blocks(rows)]


def unpivoted(rows):
    names = dict(BALANCE_FIELD_MAP)
    return [(r["payload_id"], num, label, names[k], text(v))
            for r, num, label, b in _blocks(rows) for k, v in b.items() if k in names]


def aggregated(rows):
    out = []
    for r, doc in landings(rows, "accounts"):
        for a in doc:
            g = a.get("aggregatedBalance")
            if isinstance(g, dict) and g:
                out.append((r["payload_id"], (a.get("securitiesAccount") or {}).get("accountNumber"),
                            r["fetched_at"], dec(g.get("currentLiquidationValue")),
                            dec(g.get("liquidationValue"))))
    return out


def trades(rows):
    out = []
    for r, doc in landings(rows, "transactions"):
        for t in doc:
            if t.get("type") != "TRADE":
                continue
            for i, it in enumerate(t.get("transferItems") or []):
                out.append((r["payload_id"], whole(t.get("activityId")), i, instant(t.get("time")),
                            t.get("accountNumber"), t.get("type"), instant(t.get("tradeDate")),
                            whole(t.get("positionId")), whole(t.get("orderId")),
                            dbl(t.get("netAmount")), it.get("symbol"), dbl(it.get("quantity")),
                            dbl(it.get("price")), dbl(it.get("commission")), it.get("description")))
    return out


def order_times(rows):
    return [(r["payload_id"], i, whole(o.get("orderId")), instant(o.get("enteredTime")),
             instant(o.get("closeTime")))
            for r, doc in landings(rows, "orders") for i, o in enumerate(doc)]


def audit(rows):
    out = []
    for r in rows:
        ok = loads(r["body"]) is not None
        out.append((r["payload_id"], r["dataset"], r["fetched_at"], r["fetched_at"],
                    "succeeded" if ok else "failed"))
    return out
