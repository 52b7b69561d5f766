"""All-pairs scorer for the fuzzy match tiers, in plain Python, used to check the distributed join."""

import re


def norm(x):
    if x is None:
        return None
    return re.sub(r"[^\w]+|_", lambda m: "_" if m.group(0) == "_" else " ", x.lower()).strip()


def token_sort(s):
    return " ".join(sorted(t for t in s.split(" ") if t))


def lcs(a, b):
    prev = [0] * (len(b) + 1)
    for x in a:
        cur = [0]
        for j, y in enumerate(b):
            cur.append(prev[j] + 1 if x == y else max(prev[j + 1], cur[j]))
        prev = cur
    return prev[-1]


def score(a, b):
    a, b = token_sort(a), token_sort(b)
    if not a and not b:
        return 0.0
    return 200.0 * lcs(a, b) / (len(a) + len(b))


def best(query, candidates, threshold=85.0):
    """candidates: list of (order, id, text). Highest score >= threshold, ties to smallest order."""
    top = None
    for order, cid, text in candidates:
        a, b = token_sort(query), token_sort(text)
        total = len(a) + len(b)
        if total == 0:
            continue
        l = lcs(a, b)
        if 200 * l < threshold * total:
            continue
        s = 200.0 * l / total
        if top is None or s > top[0] or (s == top[0] and order < top[1]):
            top = (s, order, cid)
    return top
