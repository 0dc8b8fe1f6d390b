"""Suffix arrays by linear grouping.

Suffixes are grouped by the longest Lyndon word that begins them.  Groups are
handled from the highest to the lowest: each suffix of a group points to the
nearest earlier suffix of a lower group, and the suffixes pointed to are moved
up within their own groups, further the more often they were pointed to.  When
the lowest group is done, the groups are final, and one pass over the emerging
array puts each group's suffixes in order.  Nothing is renamed or sorted again.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence


def suffix_array(text: Sequence[int]) -> list[int]:
    """Start positions of all suffixes in lexicographic order; symbols are integers."""
    n = len(text)
    if not n:
        return []
    order = sorted(range(n), key=text.__getitem__)  # the first groups: by first symbol
    place = [0] * n  # of each suffix in ``order``
    group = [0] * n  # where the suffix's group begins
    size = [0] * n  # of the group that begins there
    begin = 0
    for k, s in enumerate(order):
        if text[s] != text[order[begin]]:
            begin = k
        place[s], group[s] = k, begin
        size[begin] += 1

    lower = list(range(-1, n - 1))  # the nearest earlier suffix of a lower group
    end = n
    while end:
        begin = group[order[end - 1]]
        pointed: dict[int, int] = defaultdict(int)
        for s in sorted(order[begin:end]):
            p = lower[s]
            while p >= 0 and group[p] >= begin:
                p = lower[p]
            lower[s] = p
            if p >= 0:
                pointed[p] += 1
        by_count: dict[int, list[int]] = defaultdict(list)
        for p, count in pointed.items():
            by_count[count].append(p)
        for count in sorted(by_count, reverse=True):
            moved: dict[int, int] = {}  # how many have left each group
            for p in by_count[count]:
                g = group[p]
                gone = moved[g] = moved.get(g, 0) + 1
                to, at = g + size[g] - gone, place[p]
                other = order[to]
                order[to], order[at], place[p], place[other] = p, other, to, at
            for g, gone in moved.items():
                size[g] -= gone
                fresh = g + size[g]
                if size[g]:
                    size[fresh] = gone
                    for p in order[fresh : fresh + gone]:
                        group[p] = fresh
                else:
                    size[g] = gone
        end = begin

    free = list(range(n))  # the next free place of the group that begins there
    placed = [False] * n
    out = [0] * n
    before = n  # the empty suffix comes first
    for k in range(-1, n):
        if k >= 0:
            before = out[k]
        p = before - 1
        while p >= 0 and not placed[p]:
            g = group[p]
            out[free[g]] = p
            free[g] += 1
            placed[p] = True
            p = lower[p]
    return out
