"""Simple-8b: whole numbers packed into 64-bit words, with offsets for vectorised decoding.

A word's top four bits select how its other 60 are cut: into 60 numbers of one bit, or
30 of two, and so on to one of 60. Numbers are packed in frames of ``FRAME``, each
beginning a word of its own; the offsets of the frames' first words let all frames be
decoded at once. A number of more than 60 bits escapes into two words of 32 bits each.
"""

from __future__ import annotations

import numpy as np

FRAME = 512
#: Selectors 2 to 15: numbers in a word, and bits of each.
COUNTS = np.array([1, 0, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([32, 32, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
LOW, HIGH = 0, 1  # the selectors of an escape's two words


def _bits(values: np.ndarray) -> np.ndarray:
    """Bits that each number needs, 0 for zero."""
    out = np.zeros(values.shape, np.uint8)
    for width in np.unique(WIDTHS[2:]):
        out[values >> np.uint64(width - 1) > 0] = width
    out[values >> np.uint64(60) > 0] = 64
    for narrow, wide in zip(np.unique(WIDTHS[2:])[:-1], np.unique(WIDTHS[2:])[1:], strict=True):
        out[(out == narrow) & (values >> np.uint64(narrow) > 0)] = wide
    return out


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words, and the offset of each frame's first word among them."""
    frames = -(-len(values) // FRAME)
    width = FRAME + int(COUNTS.max())  # zeros behind each frame, for the windows below
    grid = np.zeros((frames, width), np.uint64)
    full = np.zeros(frames * FRAME, np.uint64)
    full[:len(values)] = values
    grid[:, :FRAME] = full.reshape(frames, FRAME)
    flat = grid.ravel()
    need = _bits(flat)

    # The selector that takes most numbers from each place on, by the widest number in reach.
    choice = np.where(need > 60, LOW, 15).astype(np.uint8)
    widest, reach = need, 1
    for selector in range(14, 1, -1):
        count = int(COUNTS[selector])
        step = count - reach
        moved = np.zeros_like(widest)
        while step > 0:
            by = min(step, reach)
            moved[:-by], moved[-by:] = widest[by:], 0
            widest, reach, step = np.maximum(widest, moved), reach + by, step - by
        choice[widest <= WIDTHS[selector]] = selector

    # All frames advance together, a word at a time.
    at, frame = np.arange(frames) * width, np.arange(frames)
    ends = at + np.minimum(FRAME, len(values) - frame * FRAME)
    starts, owners = [], []
    while len(at):
        starts.append(at)
        owners.append(frame)
        at = at + COUNTS[choice[at]]
        more = at < ends[frame]
        at, frame = at[more], frame[more]
    if not starts:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    start, owner = np.concatenate(starts), np.concatenate(owners)
    start = start[np.argsort(owner, kind="stable")]

    selected = choice[start]
    size = np.where(selected == LOW, 2, 1)
    place = np.cumsum(size) - size
    words = np.zeros(int(size.sum()), np.uint64)
    for selector in np.unique(selected):
        mine = selected == selector
        first, count, bits = start[mine], int(COUNTS[selector]), int(WIDTHS[selector])
        if selector == LOW:
            words[place[mine]] = flat[first] & np.uint64(0xFFFFFFFF)
            words[place[mine] + 1] = flat[first] >> np.uint64(32) | np.uint64(HIGH << 60)
            continue
        packed = np.full(len(first), int(selector) << 60, np.uint64)
        for k in range(count):
            packed |= flat[first + k] << np.uint64(k * bits)
        words[place[mine]] = packed
    return words, place[np.searchsorted(start // width, np.arange(frames))]


def unpack(words: np.ndarray, offsets: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` numbers of packed words."""
    out = np.zeros(len(offsets) * FRAME + int(COUNTS.max()), np.uint64)
    selected = (words >> np.uint64(60)).astype(np.int64)
    before = np.cumsum(COUNTS[selected]) - COUNTS[selected]
    frame = np.repeat(np.arange(len(offsets)), np.diff(np.append(offsets, len(words))))
    inside = before - before[offsets][frame]
    place = frame * FRAME + inside
    for selector in np.unique(selected):
        mine = np.flatnonzero(selected == selector)
        bits, to = int(WIDTHS[selector]), place[mine]
        mask = np.uint64((1 << bits) - 1)
        if selector == HIGH:
            out[to - 1] |= (words[mine] & mask) << np.uint64(32)
            continue
        for k in range(int(COUNTS[selector])):
            inner = inside[mine] + k < FRAME
            out[to[inner] + k] = words[mine[inner]] >> np.uint64(k * bits) & mask
    return out[:n]
