"""A plain-Python model of loading landed CSV files, to check the Spark jobs against.

It reads the same lines with Python's csv module and applies the loading
rules row by row: pick a version per path, bind cells by header name, type
them, and keep cells that fail their type.
"""

from __future__ import annotations

import csv
import datetime as dt
import json
import re
from collections import defaultdict

# Types the point-of-sale columns are expected to get from inference.
EXPECTED_TYPES = {
    "transaction_id": "bigint",
    "quantity": "int",
    "discount_pct": "int",
    "unit_price": "double",
    "amount": "double",
    "transaction_ts": "timestamp",
}

INT = re.compile(r"^[+-]?[0-9]+$")
DEC = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
TS = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$")


def parse(raw, kind):
    if raw is None or kind == "string":
        return raw
    if kind in ("int", "bigint"):
        if not INT.match(raw):
            return None
        v = int(raw)
        lim = 2**31 if kind == "int" else 2**63
        return v if -lim <= v < lim else None
    if kind == "double":
        if not DEC.match(raw):
            return None
        v = float(raw)
        return v if v not in (float("inf"), float("-inf")) else None
    if kind == "timestamp":
        if not TS.match(raw):
            return None
        try:
            return dt.datetime.strptime(raw, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return None
    raise ValueError(kind)


def versions(lines):
    files = defaultdict(list)
    for r in lines:
        files[(r["file_path"], r["landed_at"])].append((r["line_no"], r["line"]))
    return {k: [line for _, line in sorted(v)] for k, v in files.items()}


def column_order(chosen_files):
    first = {}
    for (_, landed), body in chosen_files.items():
        header = body[0]
        if header not in first or landed < first[header]:
            first[header] = landed
    order = []
    for header, _ in sorted(first.items(), key=lambda kv: (kv[1], kv[0])):
        for name in next(csv.reader([header])):
            if name not in order:
                order.append(name)
    return order


def load(lines, latest=False):
    """Rows of a one-run load: (values by column, rescued dict, file, landed_at, line_no)."""
    files = versions(lines)
    by_path = defaultdict(list)
    for path, landed in files:
        by_path[path].append(landed)
    chosen = {(p, max(ls) if latest else min(ls)): files[(p, max(ls) if latest else min(ls))] for p, ls in by_path.items()}
    order = column_order(chosen)
    out = []
    for (path, landed), body in chosen.items():
        names = next(csv.reader([body[0]]))
        for i, line in enumerate(body[1:], start=2):
            if line == "":
                continue
            cells = next(csv.reader([line]))
            raw = {n: (cells[j] if j < len(cells) and cells[j] != "" else None) for j, n in enumerate(names)}
            values, rescued = {}, {}
            for c in order:
                kind = EXPECTED_TYPES.get(c, "string")
                v = parse(raw.get(c), kind)
                if raw.get(c) is not None and v is None and kind != "string":
                    rescued[c] = raw[c]
                values[c] = v
            out.append((values, rescued or None, path, landed, i))
    return order, out


def rescued_json(rescued):
    return None if rescued is None else json.dumps(rescued, sort_keys=True)


def scan_text(lines):
    """Latest version of each path, cells bound by header name as raw text: (values by column, path)."""
    files = versions(lines)
    by_path = defaultdict(list)
    for path, landed in files:
        by_path[path].append(landed)
    chosen = {(p, max(ls)): files[(p, max(ls))] for p, ls in by_path.items()}
    order = column_order(chosen)
    out = []
    for (path, _), body in chosen.items():
        names = next(csv.reader([body[0]]))
        for line in body[1:]:
            if line == "":
                continue
            cells = next(csv.reader([line]))
            raw = {n: (cells[j] if j < len(cells) and cells[j] != "" else None) for j, n in enumerate(names)}
            out.append(({c: raw.get(c) for c in order}, path))
    return order, out


def first_seen(lines):
    """Earliest landing of a loaded version naming each column (one load, earliest versions)."""
    files = versions(lines)
    earliest = {}
    for path, landed in files:
        if path not in earliest or landed < earliest[path]:
            earliest[path] = landed
    seen = {}
    for path, landed in earliest.items():
        for name in next(csv.reader([files[(path, landed)][0]])):
            if name not in seen or landed < seen[name]:
                seen[name] = landed
    return seen
