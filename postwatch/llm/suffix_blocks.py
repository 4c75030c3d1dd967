"""Equal strings of a fixed length in a buffer, by blockwise suffix sorting.

Suffixes are compared by their first ``length`` bytes only.  A difference
cover of period 7 holds three of seven positions, chosen so that for any two
suffixes some offset below 7 leads both to a cover position.  Ranking the
strings at cover positions once, by doubling, is therefore enough to settle
every long tie: equal leading and closing bytes and an equal rank at a shared
offset mean equal strings.  Suffixes are sorted by their leading bytes and
taken block by block, so working memory depends on the block.
"""

from __future__ import annotations

import numpy as np

PERIOD = 7
COVER = (0, 1, 3)  # every difference modulo 7 is one of two members
BLOCK = 1 << 19  # suffixes that are settled together
HEAD = 8  # bytes that fit into one number
SHORTEST = 16  # least string length the ranks can cover

_random = np.random.default_rng(20260302)
_BYTE_VALUES = _random.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_STEP = 0x9E3779B97F4A7C15
_SLOT_BITS = 22
_FACTORS = _random.integers(1, 2**63, 2, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def eights(data: np.ndarray) -> np.ndarray:
    """The number spelled by the 8 bytes at each position, zeros after the end."""
    padded = np.concatenate((data, np.zeros(HEAD, np.uint8)))
    return np.ndarray(len(data), ">u8", padded.data, strides=(1,)).astype(np.uint64)


def _names(values: np.ndarray) -> np.ndarray:
    """Ranks of values among the distinct ones."""
    return np.unique(values, return_inverse=True)[1].astype(np.int64)


def cover_ranks(data: np.ndarray, blocks: int) -> np.ndarray:
    """At each cover position the rank of its next ``blocks`` x 7 bytes.

    Cover positions are closed under steps of 7, so longer strings are
    ranked by pairs of shorter ones.  Other positions hold 0.
    """
    rows = -(-len(data) // PERIOD) + blocks
    first = np.zeros(rows * PERIOD, np.uint64)
    first[: len(data)] = eights(data) >> np.uint64(8)
    columns = first.reshape(rows, PERIOD)[:, COVER]
    names, size = _names(columns.ravel()).reshape(columns.shape), 1
    while size < blocks:
        step = min(size, blocks - size)
        later = np.zeros_like(names)
        later[:-step] = names[step:]
        names, size = _names((names << 32 | later).ravel()).reshape(columns.shape), size + step
    ranks = np.zeros((rows, PERIOD), np.int64)
    ranks[:, COVER] = names
    return ranks.ravel()


def maybe_repeated(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """False only for strings that certainly occur once among ``starts``,
    which must rise."""
    marks = np.empty(len(starts), np.uint64)
    part = 1 << 20
    power = np.cumprod(np.full(part + length + 1, _STEP, np.uint64))
    inverse = np.cumprod(np.full(part, pow(_STEP, -1, 1 << 64), np.uint64))
    cuts = np.searchsorted(starts, np.arange(0, len(data) + part, part))
    for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
        piece = data[k * part : (k + 1) * part + length]
        total = np.concatenate(([np.uint64(0)], np.cumsum(_BYTE_VALUES[piece] * power[: len(piece)])))
        at = starts[a:b] - k * part
        mark = (total[at + length] - total[at]) * inverse[at]
        marks[a:b] = mark ^ (mark >> np.uint64(32))
    order = np.sort(marks)
    twice = order[1:][order[1:] == order[:-1]]
    found = np.ones(len(starts), bool)
    for factor in _FACTORS:
        shared = np.zeros(1 << _SLOT_BITS, bool)
        shared[twice * factor >> np.uint64(64 - _SLOT_BITS)] = True
        found &= shared[marks * factor >> np.uint64(64 - _SLOT_BITS)]
    return found


def least_owners(data: np.ndarray, starts: np.ndarray, owners: np.ndarray, length: int) -> np.ndarray:
    """For the string at each start, the least owner of an equal string.

    ``owners`` must not rise along ``starts``, and ``length`` must be at
    least :data:`SHORTEST`.
    """
    blocks = (length - PERIOD + 1) // PERIOD
    ranks = cover_ranks(data, blocks)
    numbers = eights(data)
    heads = numbers[starts]
    order = np.argsort(heads, kind="stable")
    new = np.flatnonzero(np.diff(heads[order])) + 1
    edges, least = [0], np.empty(len(starts), np.int64)
    while edges[-1] < len(order):  # blocks end where the leading bytes change
        k = np.searchsorted(new, edges[-1] + BLOCK)
        edges.append(int(new[k]) if k < len(new) else len(order))
    for a, b in zip(edges, edges[1:]):
        mine = order[a:b]
        tie = np.cumsum(np.diff(heads[mine], prepend=heads[mine[:1]]) != 0)
        back_in_order = np.argsort(mine)
        mine, tie = mine[back_in_order], tie[back_in_order]
        at = starts[mine]
        for back in range(HEAD, length - blocks * PERIOD + HEAD, HEAD):
            tie = _names(tie << 32 | _names(numbers[at + length - back]))
        offset = (np.array(COVER) - at[:, None]) % PERIOD
        key = (tie[:, None] * PERIOD + offset) << 32 | ranks[at[:, None] + offset]
        name = _names(key.ravel())
        found = np.zeros(int(name.max()) + 1, np.int64)
        found[name] = np.repeat(owners[mine], len(COVER))  # the last, least owner stays
        least[mine] = found[name].reshape(-1, len(COVER)).min(axis=1)
    return least
