"""The prefix trie by brute force, for comparison."""

from __future__ import annotations

import hashlib
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Rows of the trie for each conversation's turns, (role, text), in order."""
    members: dict[tuple, list[int]] = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    totals = {}
    for node in sorted(members, key=len, reverse=True):
        below = [totals[other] for other in members if len(other) == len(node) + 1 and other[:-1] == node]
        own = (len(members[node]) - 1) * len(WORD.findall(node[-1][1])) if node else 0
        totals[node] = (len(below), sum(b[1] for b in below) or 1, own + sum(b[2] for b in below))
    rows = []
    for node, convs in members.items():
        ends = ",".join(map(str, sorted(c for c in convs if len(conversations[c]) == len(node))))
        parent = min(members[node[:-1]]) if node else None
        rows.append((min(convs), len(node), parent, len(convs), *totals[node], hashlib.sha256(ends.encode()).hexdigest()))
    return rows
