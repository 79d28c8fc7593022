"""Plain-Python models of the ranking rules, used as brute-force oracles."""

from __future__ import annotations


def java_hash(s: str) -> int:
    h = 0
    data = s.encode("utf-16-be")
    for i in range(0, len(data), 2):
        h = (31 * h + int.from_bytes(data[i:i + 2], "big")) % (1 << 32)
    return h - (1 << 32) if h >= (1 << 31) else h


def open_pagerank(links: list[tuple[str, str]], rounds: int = 5, d: float = 0.85) -> dict[str, float]:
    distinct = sorted(set(links))
    out: dict[str, list[str]] = {}
    for s, t in distinct:
        out.setdefault(s, []).append(t)
    ranks = {s: 1.0 for s in out}
    for _ in range(rounds):
        received: dict[str, float] = {}
        for s, targets in out.items():
            if s in ranks:
                for t in targets:
                    received[t] = received.get(t, 0.0) + ranks[s] / len(targets)
        ranks = {t: (1 - d) + d * v for t, v in received.items()}
    return ranks


def closed_pagerank(vertices: list[str], edges: list[tuple[str, str]], rounds: int = 5,
                    d: float = 0.85, initial: float = 1.0, normalize: bool = True) -> dict[str, float]:
    degree: dict[str, int] = {}
    for s, _ in edges:
        degree[s] = degree.get(s, 0) + 1
    ranks = {v: initial for v in vertices}
    for _ in range(rounds):
        received = {v: 0.0 for v in vertices}
        for s, t in edges:
            received[t] += ranks[s] / degree[s]
        ranks = {v: (1 - d) + d * received[v] for v in vertices}
    if normalize and ranks:
        factor = len(ranks) / sum(ranks.values())
        ranks = {v: r * factor for v, r in ranks.items()}
    return ranks
