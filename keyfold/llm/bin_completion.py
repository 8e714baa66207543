"""Bin packing by bin completion over counts of equal lengths.

Only lengths matter for packing, so the search works on how often each length occurs:
a few thousand numbers, however many documents there are.  A solution is a list of
fillings, each with the number of bins that get it.
"""

from __future__ import annotations

from bisect import bisect_right

Filling = tuple[int, ...]

#: Steps spent on one bin's fillings, and bins opened during the whole search.  They limit how
#: long a better packing is looked for; whatever they are, every item is packed.
FILLING_STEPS = 400
SEARCH_STEPS = 10_000
CHOICES = 3


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[Filling, int]]:
    """Every length, longest first, into the fullest bins that still take it."""
    open_bins: dict[int, list[tuple[Filling, int]]] = {}
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left and (rooms := [room for room in open_bins if room >= length]):
            room = min(rooms)
            filling, bins = open_bins[room].pop()
            used = min(left, bins)
            if bins > used:
                open_bins[room].append((filling, bins - used))
            if not open_bins[room]:
                del open_bins[room]
            open_bins.setdefault(room - length, []).append(((*filling, length), used))
            left -= used
        fit = capacity // length
        for copies, bins in ((fit, left // fit), (left % fit, 1)):
            if copies and bins:
                open_bins.setdefault(capacity - copies * length, []).append(((length,) * copies, bins))
    return [group for groups in open_bins.values() for group in groups]


def fillings(counts: dict[int, int], capacity: int) -> list[tuple[int, Filling]]:
    """The best fillings around the longest item, as (waste, filling), least waste first.

    A filling that leaves room for another item is dominated by the one with that item,
    and an exact fit by a single item dominates every other way to fill the same room.
    """
    sizes = sorted(counts)
    longest = sizes[-1]
    found: list[tuple[int, Filling]] = []
    steps = 0
    stack = [((longest,), capacity - longest)]
    while stack and steps < FILLING_STEPS and sum(waste == 0 for waste, _ in found) < CHOICES:
        steps += 1
        chosen, room = stack.pop()
        free = lambda size: counts.get(size, 0) > chosen.count(size)
        if room <= chosen[-1] and free(room):
            found.append((0, (*chosen, room)))
            continue
        following = []
        for at in range(bisect_right(sizes, min(room, chosen[-1])) - 1, -1, -1):
            if free(sizes[at]):
                following.append(((*chosen, sizes[at]), room - sizes[at]))
                if len(following) == 2 * CHOICES:
                    break
        stack += reversed(following)
        if not following:
            found.append((room, chosen))
    if not found:
        chosen, room = (longest,), capacity - longest
        for size in reversed(sizes):
            while size <= room and counts[size] > chosen.count(size):
                chosen, room = (*chosen, size), room - size
        found.append((room, chosen))
    return sorted(set(found), key=lambda x: (x[0], len(x[1]), [-size for size in x[1]]))[:CHOICES]


def pack(counts: dict[int, int], capacity: int) -> list[tuple[Filling, int]]:
    """Fillings and their numbers of bins that together hold all items, in few bins.

    Branch and bound: the first solution to beat is best fit's; a branch ends when the
    room it has wasted rules out fewer bins than the best solution has.
    """
    counts = {length: n for length, n in counts.items() if n}
    best = best_fit(counts, capacity)
    total = sum(length * n for length, n in counts.items())
    fewest = -(-total // capacity)
    bins_of_best = sum(n for _, n in best)
    path: list[tuple[Filling, int]] = []
    choices: list[list[tuple[int, Filling]]] = [fillings(counts, capacity)] if counts else []
    wasted, steps = 0, 0
    while choices and steps < SEARCH_STEPS and bins_of_best > fewest:
        if len(path) == len(choices):
            filling, bins = path.pop()
            wasted -= bins * (capacity - sum(filling))
            for size in filling:
                counts[size] = counts.get(size, 0) + bins
        if not choices[-1]:
            choices.pop()
            continue
        steps += 1
        waste, filling = choices[-1].pop(0)
        bins = min(counts[size] // filling.count(size) for size in set(filling))
        if wasted + bins * waste > (bins_of_best - 1) * capacity - total:
            bins = 1
        if wasted + bins * waste > (bins_of_best - 1) * capacity - total:
            continue
        for size in filling:
            counts[size] -= bins
            if not counts[size]:
                del counts[size]
        path.append((filling, bins))
        wasted += bins * waste
        if counts:
            choices.append(fillings(counts, capacity))
        else:
            best, bins_of_best = list(path), sum(n for _, n in path)
    return best
