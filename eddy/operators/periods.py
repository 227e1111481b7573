"""Cut a series of counts into periods with levels of their own."""

from __future__ import annotations

import numpy as np


def level_periods(counts: np.ndarray, cost: int, least: int) -> list[int]:
    """First places of the periods into which ``counts`` is cut most cheaply.

    A period costs ``cost`` plus the distances of its counts from their
    median, and has at least ``least`` counts; a series too short to cut is
    one period. Of equally cheap cuts, the one with the fewest periods wins,
    then the one whose first differing period starts earlier.

    The best cut of each rest of the series is found from the end. A place is
    given up as a next start once a place before it does better, because a
    cut never makes distances larger.
    """
    n = len(counts)
    values, held = np.unique(counts, return_inverse=True)
    steps = np.diff(values)
    # below[i, v]: how many of the first i counts are at most values[v]. Summed over the steps between values, the
    # smaller side of each gives the distances from the median.
    below = np.zeros((n + 1, len(steps)), "i8")
    below[1:] = (held[:, None] <= np.arange(len(steps))).cumsum(0)
    unit = n + 1  # a period adds 1, so equal costs are ordered by their number
    best = np.full(n + 1, np.iinfo("i8").max)
    best[n], following = 0, np.zeros(n + 1, "i8")
    until = np.full(n + 1, -1)  # places up to here have a better next start
    alive = np.array([n])
    for start in range(n - min(least, n), -1, -1):
        if start + least < n and best[start + least] < best[0]:
            alive = np.append(start + least, alive)
        alive = alive[until[alive] < start]
        inside = below[alive] - below[start]
        apart = (np.minimum(inside, (alive - start)[:, None] - inside) * steps).sum(1) * unit + best[alive]
        pick = int(apart.argmin())  # the earliest of equals
        best[start], following[start] = apart[pick] + cost * unit + 1, alive[pick]
        worse = alive[(apart > best[start]) & (until[alive] < 0)]
        until[worse] = start - least
    starts, at = [], 0
    while at < n:
        starts.append(at)
        at = int(following[at])
    return starts
