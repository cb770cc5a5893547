"""Plain versions of operators, written without the library, that its results are compared with."""

from __future__ import annotations

import hashlib
import heapq

WHITE = " \t\n\x0b\x0c\r"
ALLOWED = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 3}, 3: {"u": 2}}


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def repaired(messages: list[tuple[int | None, str, str]]) -> tuple:
    """(gaps, blank, duplicate, truncated, illegal, cost, audit, messages) of one conversation, by shortest paths."""
    messages = sorted(messages, key=lambda m: (m[0] is not None, m[0] or 0, m[1], m[2]))
    turns = {turn for turn, *_ in messages if turn is not None}
    seen, rows = set(), []
    for _, role, text in messages:
        end = text.rstrip(WHITE)
        rows.append((role, text, "B" if not end else "D" if (role, text) in seen else "" if end[-1] in ".!?" else "T"))
        seen.add((role, text))
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    ways, done = [(0, "", 0, 0, ())], set()
    while True:
        cost, audit, at, state, said = heapq.heappop(ways)
        if (at, state) in done:
            continue
        done.add((at, state))
        if at == len(rows) and state in (0, 3):
            break
        needed = "assistant" if state == 2 else "user"
        after = ALLOWED[state][needed[0]]
        heapq.heappush(ways, (cost + 5, audit + "I", at, after, (*said, (needed, ""))))
        if at < len(rows):
            role, text, fault = rows[at]
            heapq.heappush(ways, (cost + 2, audit + "D", at + 1, state, said))
            if fault not in ("B", "D"):
                more = cost + 5 * (fault == "T")
                heapq.heappush(ways, (more + 1, audit + "R", at + 1, after, (*said, (needed, text))))
                if role[:1] in ALLOWED[state]:
                    heapq.heappush(ways, (more, audit + "K", at + 1, ALLOWED[state][role[:1]], (*said, (role, text))))
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0,
            *(sum(fault == kind for *_, fault in rows) for kind in "BDT"), illegal, cost, audit, list(said))


def hash_levels(nodes: list[str]) -> list[list[str]]:
    """All levels of a tree in which up to three nodes have one parent."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        last = levels[-1]
        levels.append([digest("".join(last[n:n + 3])) for n in range(0, len(last), 3)])
    return levels


def row_text(values: tuple) -> str:
    return "".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)


def manifest(rows: list[tuple]) -> dict:
    """(leaf, subroot, root, path) by row of (id, group, ...)."""
    groups: dict = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, digest(row_text(r)))):
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = [hash_levels([digest(row_text(row)) for row in groups[name]]) for name in names]
    whole = hash_levels([tree[-1][0] for tree in trees])

    def beside(levels: list[list[str]], at: int) -> list[tuple[str, str]]:
        found = []
        for level in levels[:-1]:
            start = at // 3 * 3
            found.append(("".join(level[start:at]), "".join(level[at + 1:start + 3])))
            at //= 3
        return found

    return {row: (tree[0][n], tree[-1][0], whole[-1][0], beside(tree, n) + beside(whole, place))
            for place, (name, tree) in enumerate(zip(names, trees)) for n, row in enumerate(groups[name])}
