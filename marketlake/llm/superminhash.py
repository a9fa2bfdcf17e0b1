"""SuperMinHash signatures of many sets at once.

Each element visits all registers in a pseudo-random order of its own and offers
`rank + fraction` to the register it visits at that rank; a register keeps its
minimum.  The ranks of one element are a permutation, hence correlated, which
lowers the variance against independent hashes.  A set stops early: once every
register holds less than the next rank, later ranks cannot change anything.  All
elements of a batch take one rank at a time, so the work is array passes.
"""

from __future__ import annotations

import numpy as np

from .words import mix

_LOW = np.uint64(0xFFFFFFFF)
_HALF = np.uint64(32)


def signatures(elements: np.ndarray, rows: np.ndarray, registers: int) -> np.ndarray:
    """One row of `registers` 64-bit values (rank in the high half, fraction in the low) per set.

    `rows` holds the offsets of each set in `elements`.  Repeated elements change
    nothing.  Empty sets keep the largest value in every register.
    """
    n_sets = len(rows) - 1
    out = np.full(n_sets * registers, np.iinfo(np.uint64).max, np.uint64)
    owner = np.repeat(np.arange(n_sets), np.diff(rows))
    values, order = elements, None
    for rank in range(registers):
        if not len(values):
            break
        draw = mix(values ^ mix(np.array([rank + 1], np.uint64))[0])
        pick = rank + ((draw & _LOW) * np.uint64(registers - rank) >> _HALF).astype(np.int64)
        if order is None:
            register, first_pick = pick, pick
        else:
            at = np.arange(len(values))
            register = order[at, pick].astype(np.int64)
            order[at, pick] = order[:, rank]
            order[:, rank] = register
        np.minimum.at(out, owner * registers + register, (np.uint64(rank) << _HALF) | (draw >> _HALF))
        worst = out.reshape(n_sets, registers).max(axis=1)
        open_sets = worst >= np.uint64(rank + 1) << _HALF
        keep = open_sets[owner]
        if order is None:
            # Orders are only spelt out for sets that need a second rank.
            values, owner, first_pick = values[keep], owner[keep], first_pick[keep]
            order = np.tile(np.arange(registers, dtype=np.uint16), (len(values), 1))
            at = np.arange(len(values))
            order[at, first_pick], order[at, 0] = 0, first_pick
        elif not keep.all():
            values, owner, order = values[keep], owner[keep], order[keep]
    return out.reshape(n_sets, registers)


def bands(signature: np.ndarray, rows_per_band: int) -> np.ndarray:
    """One 64-bit key per band of consecutive registers."""
    n_sets, registers = signature.shape
    parts = signature.reshape(n_sets, registers // rows_per_band, rows_per_band)
    key = mix(parts[:, :, 0] + np.arange(parts.shape[1], dtype=np.uint64))
    for k in range(1, rows_per_band):
        key = mix(key ^ parts[:, :, k])
    return key
