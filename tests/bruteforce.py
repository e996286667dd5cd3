"""Plain-Python restatements of the model rules, used only to test the Spark jobs.

They follow the written rules value by value on small inputs, with no Spark.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

EMAIL = re.compile(r"[a-z0-9._%+-]+@[a-z0-9.-]+[.][a-z]{2,}")
ISO_DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")
NUMBER = re.compile(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?")


def to_decimal(text, scale: int, precision: int):
    if text is None:
        return None
    s = text.strip(" \t\n\r\f\v")
    if not NUMBER.fullmatch(s):
        return None
    try:
        d = Decimal(s).quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    digits = len(d.as_tuple().digits) if d != 0 else 1
    if max(digits, scale + 1) > precision or len(str(abs(d)).split(".")[0]) > precision - scale:
        return None
    return d


def strict_date(text):
    if text is None or not ISO_DATE.fullmatch(text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def trim_spaces(s):
    return None if s is None else s.strip(" ")


def blank_to_null(s):
    t = trim_spaces(s)
    return t if t else None


class _Dup(ValueError):
    pass


def _no_dups(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Dup()
    return dict(pairs)


def _no_constants(_):
    raise ValueError("not JSON")


MISSING = object()


def parse_items(text):
    """(ok, value): ok False when the text is not exactly one JSON value."""
    if text is None:
        return False, None
    try:
        return True, json.loads(text, object_pairs_hook=_no_dups, parse_float=Decimal,
                                parse_constant=_no_constants)
    except (ValueError, RecursionError):
        return False, None


def value_text(v):
    if v is None or v is MISSING:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, int):
        return str(v)
    if isinstance(v, Decimal):
        return format(v.normalize(), "f")
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), sort_keys=True)


def field(item, key):
    if not isinstance(item, dict):
        return None
    return value_text(item.get(key, MISSING))


def clean_phone(p):
    if p is None:
        return None
    c = p.replace('"', "").strip(" ")
    return None if c.upper() in ("", "N/A", "NULL", "123456") else c


def clean_email(e):
    if e is None:
        return None
    c = e.strip(" ").lower()
    return c if EMAIL.fullmatch(c) else None


def week_start(d):
    return None if d is None else d - dt.timedelta(days=d.weekday())


def stg_orders(raw_rows):
    out = []
    for r in raw_rows:
        ok, items = parse_items(r["order_items"])
        out.append(dict(
            customer_id=to_decimal(r["customer_id"], 0, 38),
            customer_name=blank_to_null(r["customer_name"]),
            customer_phone=r["customer_phone"], customer_email=r["customer_email"],
            order_id=to_decimal(r["order_id"], 0, 38), order_date=strict_date(r["order_date"]),
            order_total=to_decimal(r["order_total"], 2, 18), items_ok=ok, items=items))
    return out


def stg_order_items(orders):
    lines = []
    for o in orders:
        if not o["items_ok"] or not isinstance(o["items"], list):
            continue
        for pos, item in enumerate(o["items"]):
            q = to_decimal(field(item, "quantity"), 0, 18)
            p = to_decimal(field(item, "price"), 2, 18)
            rev = None if q is None or p is None else (q * p).quantize(Decimal("0.01"))
            lines.append(dict(
                order_id=o["order_id"], line_number=pos,
                order_item_id=None if o["order_id"] is None else f"{o['order_id']}:{pos}",
                customer_id=o["customer_id"], order_date=o["order_date"],
                product_id=blank_to_null(field(item, "product_id")),
                product_name=blank_to_null(field(item, "product_name")),
                quantity=q, unit_price=p, line_revenue=rev))
    return lines


def _rank_key(*values):
    return tuple((v is not None, v) if v is not None else (False, 0) for v in values)


def dim_product(lines):
    best = {}
    for ln in lines:
        k = ln["product_id"]
        key = _rank_key(ln["order_date"], ln["order_id"], ln["line_number"])
        if k not in best or key > best[k][0]:
            best[k] = (key, ln["product_name"])
    return {k: v[1] for k, v in best.items()}


def latest_customers(orders):
    best = {}
    for o in orders:
        k = o["customer_id"]
        key = _rank_key(o["order_date"], o["order_id"])
        if k not in best or key > best[k][0]:
            best[k] = (key, o)
    return {k: dict(customer_name=o["customer_name"], customer_phone=clean_phone(o["customer_phone"]),
                    customer_email=clean_email(o["customer_email"])) for k, (_, o) in best.items()}


def _sum(values):
    vals = [v for v in values if v is not None]
    return sum(vals, Decimal(0)) if vals else None


def weekly_top_sellers(lines, products):
    groups = defaultdict(list)
    for ln in lines:
        if ln["product_id"] is not None:
            groups[(week_start(ln["order_date"]), ln["product_id"])].append(ln)
    rows = {}
    for (w, p), ls in groups.items():
        if p not in products:
            continue
        rows[(w, p)] = dict(
            product_name=products[p], units_sold=_sum(x["quantity"] for x in ls),
            order_count=len({x["order_id"] for x in ls if x["order_id"] is not None}),
            revenue=_sum(x["line_revenue"] for x in ls))
    best = defaultdict(lambda: None)
    for (w, _), r in rows.items():
        if r["revenue"] is not None and (best[w] is None or r["revenue"] > best[w]):
            best[w] = r["revenue"]
    for (w, _), r in rows.items():
        r["is_top_seller"] = 1 if r["revenue"] is not None and r["revenue"] == best[w] else 0
    return rows
