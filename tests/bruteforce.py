"""Small pure-Python models of the clustering rules, used as test oracles.

They work on Python lists and dicts and are only meant for the few hundred
lines the tests build or read; they share no code with the Spark jobs.
"""

from __future__ import annotations

import hashlib
import math
import re

MASK = 0xFFFFFFFF


def _rotl(x: int, r: int) -> int:
    return ((x << r) | (x >> (32 - r))) & MASK


def _mix_k1(k1: int) -> int:
    k1 = (k1 * 0xCC9E2D51) & MASK
    k1 = _rotl(k1, 15)
    return (k1 * 0x1B873593) & MASK


def _mix_h1(h1: int, k1: int) -> int:
    h1 ^= k1
    h1 = _rotl(h1, 13)
    return (h1 * 5 + 0xE6546B64) & MASK


def murmur3_bytes(data: bytes, seed: int = 42) -> int:
    """32-bit Murmur3 where each tail byte is mixed as its own sign-extended block."""
    h1 = seed & MASK
    n = len(data) - len(data) % 4
    for i in range(0, n, 4):
        h1 = _mix_h1(h1, _mix_k1(int.from_bytes(data[i : i + 4], "little")))
    for b in data[n:]:
        signed = b - 256 if b > 127 else b
        h1 = _mix_h1(h1, _mix_k1(signed & MASK))
    h1 ^= len(data)
    h1 ^= h1 >> 16
    h1 = (h1 * 0x85EBCA6B) & MASK
    h1 ^= h1 >> 13
    h1 = (h1 * 0xC2B2AE35) & MASK
    h1 ^= h1 >> 16
    return h1


def bucket(token: str, num_features: int = 1 << 20) -> int:
    h = murmur3_bytes(token.encode("utf-8"))
    signed = h - (1 << 32) if h >= (1 << 31) else h
    return signed % num_features


def split_on_space(value: str) -> list[str]:
    """Java's ``String.split(" ")``."""
    if value == "":
        return [""]
    parts = value.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


WS = "[\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+"


def clean(text: str | None, unicode: bool = False) -> str | None:
    if text is None:
        return None
    out = []
    for word in re.split(WS, text):
        if unicode:
            w = "".join(ch for ch in word if ch == "_" or ch.isalnum())
        else:
            w = re.sub(r"[^A-Za-z0-9_]", "", word)
        w = w.lower()
        if w:
            out.append(w)
    return " ".join(out)


def count_vector(value: str) -> dict[int, int]:
    vec: dict[int, int] = {}
    for t in split_on_space(value):
        b = bucket(t)
        vec[b] = vec.get(b, 0) + 1
    return vec


def signature(pairs: dict[int, int]) -> str:
    return ",".join(f"{b}:{c}" for b, c in sorted(pairs.items()))


def idf_table(vectors: list[dict[int, int]]) -> dict[int, float]:
    m = len(vectors)
    df: dict[int, int] = {}
    for v in vectors:
        for b in v:
            df[b] = df.get(b, 0) + 1
    return {b: math.log((m + 1) / (d + 1)) for b, d in df.items()}


def sq_dist(x: dict[int, float], c: dict[int, float]) -> float:
    keys = set(x) | set(c)
    return sum((x.get(b, 0.0) - c.get(b, 0.0)) ** 2 for b in keys)


def nearest(x: dict[int, float], cents: list[dict[int, float]]) -> tuple[int, float]:
    best = None
    for i, c in enumerate(cents):
        d = sq_dist(x, c)
        key = (round(d, 6), i)
        if best is None or key < best[0]:
            best = (key, i, d)
    return best[1], best[2]


def lloyd(
    lines: list[tuple[str, int, str]],
    k: int,
    iterations: int,
    seed: int = 42,
    mode: str = "W",
    distinct: bool = True,
):
    """Brute-force Lloyd run over ``(file_path, line_no, value)`` rows.

    Returns ``(centroids, member_of_line, assignment, sizes, errors, trace)``.
    """
    rows = sorted(lines, key=lambda r: (r[0], r[1]))
    counts = [count_vector(r[2]) for r in rows]
    if mode == "T":
        idf = idf_table(counts)
        pairs = [{b: c for b, c in v.items() if idf[b] != 0} for v in counts]
        vecs = [{b: c * idf[b] for b, c in p.items()} for p in pairs]
    else:
        pairs = counts
        vecs = [{b: float(c) for b, c in v.items()} for v in counts]
    sigs = [signature(p) for p in pairs]
    members: dict[str, int] = {}
    mult: dict[str, int] = {}
    for i, s in enumerate(sigs):
        members.setdefault(s, i)
        mult[s] = mult.get(s, 0) + 1
    order = sorted(members, key=lambda s: hashlib.md5(f"{seed}:{s}".encode()).hexdigest())
    if len(order) < k:
        raise ValueError("too few distinct vectors")
    cents = [dict(vecs[members[s]]) for s in order[:k]]
    msigs = list(members)
    weight = {s: (1 if distinct else mult[s]) for s in msigs}

    def assign_all(cs):
        return {s: nearest(vecs[members[s]], cs) for s in msigs}

    a = assign_all(cents)
    trace = [_trace(0, a, None, weight, k)]
    for r in range(1, iterations + 1):
        new = []
        for c in range(k):
            mem = [s for s in msigs if a[s][0] == c]
            if not mem:
                new.append(cents[c])
                continue
            tot = sum(weight[s] for s in mem)
            acc: dict[int, float] = {}
            for s in mem:
                for b, cnt in pairs[members[s]].items():
                    acc[b] = acc.get(b, 0) + cnt * weight[s]
            if mode == "T":
                new.append({b: idf[b] * v / tot for b, v in acc.items()})
            else:
                new.append({b: v / tot for b, v in acc.items()})
        cents = new
        prev = a
        a = assign_all(cents)
        trace.append(_trace(r, a, prev, weight, k))
    sizes = [sum(weight[s] for s in msigs if a[s][0] == c) for c in range(k)]
    errors = [sum(weight[s] * a[s][1] for s in msigs if a[s][0] == c) for c in range(k)]
    line_assign = {(rows[i][0], rows[i][1]): a[sigs[i]] for i in range(len(rows))}
    return cents, line_assign, sizes, errors, trace


def _trace(r, a, prev, weight, k):
    wsse = sum(weight[s] * a[s][1] for s in a)
    moved = None if prev is None else sum(1 for s in a if a[s][0] != prev[s][0])
    empty = k - len({a[s][0] for s in a})
    return {"round": r, "wsse": wsse, "moved": moved, "empty_clusters": empty}


def term_lookup(values: list[str]) -> dict[int, str]:
    occ: dict[str, int] = {}
    for v in values:
        for t in split_on_space(v):
            occ[t] = occ.get(t, 0) + 1
    best: dict[int, tuple[int, str]] = {}
    for t, n in occ.items():
        b = bucket(t)
        key = (-n, t.encode("utf-8"))
        if b not in best or key < (best[b][0], best[b][1].encode("utf-8")):
            best[b] = (-n, t)
    return {b: t for b, (_, t) in best.items()}


def top_terms(cent: dict[int, float], lookup: dict[int, str], n: int = 10) -> list[str]:
    first: dict[float, int] = {}
    for b, v in cent.items():
        if v > 0:
            rv = round(v, 9)
            if rv not in first or b < first[rv]:
                first[rv] = b
    ranked = sorted(first, reverse=True)[:n]
    return [lookup[first[v]] for v in ranked]
