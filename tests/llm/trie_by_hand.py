"""A conversation trie built in memory, to compare with."""

import hashlib


def nodes(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """Every node of the trie of ``{conv_id: [(role, text), ...]}``, with the columns of ``prefix_trie.NODE``."""
    members: dict[tuple, list[int]] = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    out = set()
    for path, ids in members.items():
        below = [p for p in members if p[:len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(q[:len(p)] == p and len(q) > len(p) for q in below)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p)
        ends = ",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(path))
        out.add((min(ids), len(path), min(members[path[:-1]]) if path else None, len(ids), len(children), len(leaves), saved,
                 hashlib.sha256(ends.encode()).hexdigest()))
    return out
