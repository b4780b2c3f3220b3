"""Bin completion: documents packed into as few sequences as a branch-and-bound search finds.

Documents count by length, so the work depends on how many lengths there are
and not on how many documents. A filling is a tuple of (length, how many),
longest first; a packing is a list of (times, filling).
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np

Filling = tuple[tuple[int, int], ...]
Packing = list[tuple[int, Filling]]

#: Nodes of the search tree that are visited before the best packing found so far is taken.
NODES = 1500
#: Steps that one node may spend on looking for further fillings.
STEPS = 3000
#: Documents left from which on every node of the tree packs its rest by best fit.
FEW = 500


def sequences(packing: Packing) -> int:
    return sum(times for times, _ in packing)


def fewest(held: list[int], room: int) -> int:
    """A number of sequences that no packing can go below; ``held[n]`` documents have length n.

    Documents over half of ``room`` never share a sequence. For each k, those
    over ``room`` - k leave no place for a length from k on, and what the
    others leave free is all that the shorter ones from k on can use beside them.
    """
    number = np.asarray(held, np.int64)
    many = np.append(0, np.cumsum(number))  # of lengths below the index
    tokens = np.append(0, np.cumsum(number * np.arange(len(number))))
    best, half = -(-int(tokens[-1]) // room), room // 2
    for k in range(1, half + 1):
        beside = int(many[room - k + 1] - many[half + 1]) * room - int(tokens[room - k + 1] - tokens[half + 1])
        short = int(tokens[half + 1] - tokens[k])
        best = max(best, int(many[-1] - many[half + 1]) + -(-max(0, short - beside) // room))
    return best


def best_fit(held: list[int], room: int) -> Packing:
    """Longest documents first, each into the fullest sequence that can take it; equal ones go together."""
    spaces: list[int] = []  # free places of open sequences, sorted
    groups: dict[int, Packing] = {}

    def put(free: int, times: int, filling: Filling) -> None:
        if times:
            if free not in groups:
                insort(spaces, free)
                groups[free] = []
            groups[free].append((times, filling))

    for length in range(len(held) - 1, 0, -1):
        left = held[length]
        while left:
            at = bisect_left(spaces, length)
            free, times, filling = room, left, ()
            if at < len(spaces):
                free = spaces[at]
                times, filling = groups[free].pop()
                if not groups[free]:
                    del groups[free], spaces[at]
            each = min(free // length, left)
            used = min(times, left // each)
            if filling:
                put(free, times - used, filling)
            put(free - each * length, used, (*filling, (length, each)))
            left -= used * each
    return [group for same in groups.values() for group in same]


def fillings(held: list[int], free: int, waste: int, steps: int = STEPS) -> Iterator[Filling]:
    """Undominated ways to fill ``free`` places from ``held``, at most ``waste`` of them left over, the fullest first.

    A filling is dominated if some other document could take the place of one
    or several of its own and be longer, or as long as several: what it would
    set free is easier to place elsewhere.
    """
    top = min(free, len(held) - 1)
    lengths = sum(1 << n for n in range(1, top + 1) if held[n])
    taken: dict[int, int] = {}

    def dominated(gap: int) -> bool:
        any_, several = 1, 0  # bit s: some, or several, of the filling's documents are s long together
        for length, n in taken.items():
            for _ in range(n):
                several |= several << length | (any_ & ~1) << length
                any_ |= any_ << length
        others = sum(1 << n for n in range(1, top + 1) if held[n] > taken.get(n, 0))
        return bool(several & others) or any((any_ << more) & others for more in range(1, gap + 1))

    def grow(gap: int, below: int, spare: int) -> Iterator[Filling]:
        nonlocal steps
        if gap == spare and not dominated(gap):
            yield tuple(taken.items())
        fitting = lengths & ((1 << min(gap + 1, below)) - 1)
        while fitting and gap > spare and steps > 0:
            steps -= 1
            length = fitting.bit_length() - 1
            fitting ^= 1 << length
            for n in range(min(held[length], gap // length), 0, -1):
                taken[length] = n
                yield from grow(gap - n * length, length, spare)
            del taken[length]

    for spare in range(min(waste, free) + 1):
        yield from grow(free, free + 1, spare)


def pack(held: list[int], room: int, nodes: int = NODES) -> Packing:
    """Sequences of at most ``room`` tokens for ``held[n]`` documents of each length n up to ``room``.

    Each node of the search takes the longest document left and tries the
    undominated fillings around it, as often as the documents allow and, on
    the way back, once. What is then left, packed by best fit, may make a new
    incumbent. A node is left if its waste so far rules out fewer sequences
    than the incumbent has; the search ends when the incumbent meets the lower
    bound, when nothing is left to try or after ``nodes`` nodes.
    """
    least, tokens = fewest(held, room), sum(n * count for n, count in enumerate(held))
    best = best_fit(held, room)

    def choices(held: list[int], empty: int) -> Iterator[tuple[int, Filling, int]]:
        longest = max((n for n, count in enumerate(held) if count), default=0)
        if not longest:
            return
        rest = held.copy()
        rest[longest] -= 1
        tried = []
        for filling in fillings(rest, room - longest, (sequences(best) - 1) * room - tokens - empty):
            whole = dict(filling)
            whole = ((longest, whole.pop(longest, 0) + 1), *whole.items())
            gap = room - sum(n * count for n, count in whole)
            spare = (sequences(best) - 1) * room - tokens - empty
            times = min(held[n] // count for n, count in whole)
            if gap:
                times = min(times, spare // gap)
            if times > 0:
                yield times, whole, gap
            if times > 1:
                tried.append((1, whole, gap))
        yield from tried

    path: Packing = []
    stack = [(held, 0, choices(held, 0))]
    while stack and sequences(best) > least and nodes:
        held, empty, left = stack[-1]
        step = next(left, None)
        if step is None:
            stack.pop()
            if path:
                path.pop()
            continue
        nodes -= 1
        times, filling, gap = step
        rest = held.copy()
        for n, count in filling:
            rest[n] -= times * count
        path.append((times, filling))
        if nodes % 32 == 0 or sum(rest) < FEW:  # a large rest changes little from node to node
            found = best_fit(rest, room)
            if sequences(path) + sequences(found) < sequences(best):
                best = [*path, *found]
        stack.append((rest, empty + times * gap, choices(rest, empty + times * gap)))
    return best
