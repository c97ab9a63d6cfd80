"""The smallest cut of a graph whose nodes each lean to one of two sides."""

from __future__ import annotations

from collections import deque


def cut_sides(leaning: list[int], edges: list[tuple[int, int, int]]) -> list[bool]:
    """Put each node on one of two sides at the smallest total cost; true for the positive side.

    A node placed against the sign of its leaning costs that much, and an edge (a, b, weight) costs its weight when its
    ends part. The answer comes from a maximum flow from the positive to the negative nodes, found with level graphs.
    Among equal cuts, as few nodes as possible are on the positive side.
    """
    n = len(leaning)
    source, sink = n, n + 1
    heads: list[list[int]] = [[] for _ in range(n + 2)]  # indexes into ends and room; i ^ 1 is the way back of i
    ends: list[int] = []
    room: list[int] = []

    def link(a: int, b: int, forth: int, back: int) -> None:
        heads[a].append(len(ends))
        heads[b].append(len(ends) + 1)
        ends.extend((b, a))
        room.extend((forth, back))

    for i, x in enumerate(leaning):
        if x:
            link(*((source, i) if x > 0 else (i, sink)), abs(x), 0)
    for a, b, weight in edges:
        link(a, b, weight, weight)
    while True:
        level = [-1] * (n + 2)
        level[source] = 0
        queue = deque([source])
        while queue:
            a = queue.popleft()
            for i in heads[a]:
                if room[i] and level[ends[i]] < 0:
                    level[ends[i]] = level[a] + 1
                    queue.append(ends[i])
        if level[sink] < 0:
            return [x >= 0 for x in level[:n]]
        tried = [0] * (n + 2)
        path: list[int] = []
        at = source
        while True:
            if at == sink:
                flow = min(room[i] for i in path)
                for i in path:
                    room[i] -= flow
                    room[i ^ 1] += flow
                full = next(k for k, i in enumerate(path) if not room[i])
                at = ends[path[full] ^ 1]
                del path[full:]
                continue
            while tried[at] < len(heads[at]):
                i = heads[at][tried[at]]
                if room[i] and level[ends[i]] == level[at] + 1:
                    break
                tried[at] += 1
            else:
                if not path:
                    break
                at = ends[path.pop() ^ 1]
                tried[at] += 1
                continue
            path.append(i)
            at = ends[i]
