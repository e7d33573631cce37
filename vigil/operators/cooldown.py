"""Which checks of a task fire under a cooldown, without looking at each in turn.

The next check that may fire after a given one is found by a search in the sorted
times.  These pointers are followed two, four, eight, ... steps at once, so a task
with n checks takes some log n operations on whole arrays.
"""

from __future__ import annotations

import numpy as np

NO_SLOT = -1


def microseconds(times) -> np.ndarray:
    """Timestamps without a time zone as whole microseconds."""
    return np.asarray(times, "datetime64[us]").astype(np.int64)


def fired_rows(times: np.ndarray, slots: np.ndarray, mute: int,
               last_time: int | None = None, last_slot: int = NO_SLOT) -> np.ndarray:
    """Positions of the checks that fire, given their sorted ``times`` and the
    ``mute`` period, both in microseconds.

    A check fires if it comes more than ``mute`` after the one that fired last and
    its slot isn't the one that check used.  Checks of one slot follow each other,
    and NO_SLOT may be used again and again.  ``last_time`` and ``last_slot`` tell what
    fired before the first check."""
    count = len(times)
    if not count:
        return np.empty(0, np.int64)
    changes = np.flatnonzero(slots[1:] != slots[:-1]) + 1
    slot_end = np.append(changes, count)[np.searchsorted(changes, np.arange(count), "right")]
    following = np.searchsorted(times, times + mute, "right")
    following = np.where(slots == NO_SLOT, following, np.maximum(following, slot_end))
    first = 0
    if last_time is not None:
        first = int(np.searchsorted(times, last_time + mute, "right"))
        if last_slot != NO_SLOT and slots[0] == last_slot:
            first = max(first, int(slot_end[0]))
    jump = np.append(following, count)
    fired = np.array([first])
    while fired[-1] < count:
        fired, jump = np.append(fired, jump[fired]), jump[jump]
    return fired[fired < count]
