"""Plain-Python versions of the graph and similarity rules, for small inputs."""

from __future__ import annotations

import collections
import heapq
import re


def graph(papers):
    """Adjacency sets, shared-paper weights and entry counts from author lists."""
    adj = collections.defaultdict(set)
    weight = collections.Counter()
    entries = collections.Counter()
    for authors in papers:
        if authors is None:
            continue
        for a in authors:
            if a is not None:
                entries[a] += 1
        names = sorted({a for a in authors if a is not None})
        for n in names:
            adj[n]
        for i, a in enumerate(names):
            for b in names[i + 1 :]:
                adj[a].add(b)
                adj[b].add(a)
                weight[(a, b)] += 1
    return adj, weight, entries


def components(adj):
    out = {}
    for n in sorted(adj):
        if n in out:
            continue
        seen, stack = {n}, [n]
        while stack:
            u = stack.pop()
            for v in adj[u]:
                if v not in seen:
                    seen.add(v)
                    stack.append(v)
        for u in seen:
            out[u] = (min(seen), len(seen))
    return out


def distances(adj, source):
    dist, frontier = {source: 0}, [source]
    while frontier:
        nxt = []
        for u in frontier:
            for v in adj[u]:
                if v not in dist:
                    dist[v] = dist[u] + 1
                    nxt.append(v)
        frontier = nxt
    return dist


def pagerank(adj, weight, d=0.85, rounds=5000):
    nodes = sorted(u for u in adj if adj[u])
    total = collections.Counter()
    for (a, b), w in weight.items():
        total[a] += w
        total[b] += w
    n = len(nodes)
    score = {u: 1.0 / n for u in nodes}
    for _ in range(rounds):
        inflow = collections.Counter()
        for (a, b), w in weight.items():
            inflow[b] += score[a] * w / total[a]
            inflow[a] += score[b] * w / total[b]
        new = {u: (1 - d) / n + d * inflow[u] for u in nodes}
        if max(abs(new[u] - score[u]) for u in nodes) < 1e-16:
            return new
        score = new
    return score


def triangles(adj):
    out = {}
    for u in adj:
        nb = adj[u]
        if not nb:
            continue
        t = sum(1 for v in nb for x in adj[v] if x in nb and x > v)
        k = len(nb)
        out[u] = (k, t, t / (k * (k - 1) / 2) if k >= 2 else None)
    return out


def cores(adj):
    deg = {u: len(adj[u]) for u in adj if adj[u]}
    heap = [(k, u) for u, k in deg.items()]
    heapq.heapify(heap)
    done, core, level = set(), {}, 0
    while heap:
        k, u = heapq.heappop(heap)
        if u in done or k != deg[u]:
            continue
        level = max(level, k)
        core[u] = level
        done.add(u)
        for v in adj[u]:
            if v not in done:
                deg[v] -= 1
                heapq.heappush(heap, (deg[v], v))
    return core


def near_duplicates(titles, threshold=0.8):
    sets = {}
    for i, t in titles:
        if t is None:
            continue
        words = frozenset(re.findall(r"[^\W_]+", t.lower()))
        if words:
            sets[i] = words
    ids = sorted(sets)
    out = {}
    for x, i in enumerate(ids):
        for j in ids[x + 1 :]:
            a, b = sets[i], sets[j]
            jac = len(a & b) / len(a | b)
            if jac >= threshold:
                out[(i, j)] = jac
    return out
