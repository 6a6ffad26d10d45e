"""The operators' results by direct loops over rows, for small tables."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

WORD = re.compile("[^\x20\x09-\x0D]+")
LICENSE_WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def licenses(rows):
    out = {}
    for i, text in rows:
        w = LICENSE_WORD.findall(lower(text))
        hits = []
        for phrase, label in (("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl")):
            p = phrase.split()
            hits += [(k, label) for k in range(len(w)) if w[k : k + len(p)] == p]
        starts = [k for k, _ in hits]
        out[i] = (len(w), len(hits), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in hits})))
    return out


def statistics(text):
    w = WORD.findall(text or "")
    places = defaultdict(list)
    for k in range(len(w) - 4):
        places[tuple(w[k : k + 5])].append(k)
    repeated = {k + j for v in places.values() if len(v) > 1 for k in v for j in range(5)}
    lines = Counter(x for x in (text or "").split("\n") if WORD.search(x))
    base = len(w) < 10 or 100 * len(repeated) > 20 * len(w)
    return len(w), sum(map(len, w)), sum((text or "").count(c) for c in "#*$%&|<>"), sum(lines.values()) - len(lines), len(repeated), base


def judge_url(url, rules, default="allow"):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.match("[^/?#]*", rest)[0]
        path = re.match("[^?#]*", rest[len(host) :])[0]
        host = lower(host)
    fitting = [(len(h + p), len(h), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fitting, default=None)
    return host, path, best and best[2], best[3] if best else default


def shingles(text):
    w = WORD.findall(lower(text))
    return {tuple(w[k : k + 5]) for k in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set()


def similar(rows, percent=75):
    sets = [(i, shingles(text)) for i, text in rows]
    joined = {i: i for i, _ in sets}

    def root(i):
        while joined[i] != i:
            i = joined[i]
        return i

    holders = defaultdict(list)
    for k, (_, s) in enumerate(sets):
        for x in s:
            holders[x].append(k)
    common = Counter((a, b) for v in holders.values() for n, b in enumerate(v) for a in v[:n])
    for (a, b), n in common.items():
        if 100 * n >= percent * (len(sets[a][1]) + len(sets[b][1]) - n):
            x, y = sorted((root(sets[a][0]), root(sets[b][0])))
            joined[y] = x
    return {i: (len(s), root(i)) for i, s in sets}


def without_repeats(rows, window=13):
    first, split = {}, {i: WORD.findall(text or "") for i, text in rows}
    for i in sorted(split):
        w = split[i]
        for k in range(len(w) - window + 1):
            first.setdefault(tuple(w[k : k + window]), i)
    out = {}
    for i, w in split.items():
        gone = {k + j for k in range(len(w) - window + 1) if first[tuple(w[k : k + window])] < i for j in range(window)}
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        out[i] = (len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    return out
