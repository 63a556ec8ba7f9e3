"""Encoding texts piece by piece: white space never lies inside a token of the
tokenizers used here, so a text's ids are those of its pieces between white space,
and each distinct piece is encoded once per worker.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: All Unicode white space. Python's own class would add four control characters.
CHUNK = re.compile("[^\t-\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]+")
#: What Arrow takes for white space as well.
NOT_SPACE = "[\\x1c-\\x1f]"
#: Distinct pieces kept per worker, some 200 MB; beyond it the memory starts anew.
KEPT_CHUNKS = 1_000_000
#: Characters whose pieces are in memory at once.
GROUP_CHARS = 2_000_000


class ChunkEncoder:
    """Ids of texts, by a function that encodes a list of distinct pieces.

    ``encode`` gets pieces without white space and returns each one's ids as
    little-endian unsigned 32-bit integers.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]]):
        self.encode = encode
        self.known: dict[str, bytes] = {}

    def ids(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text in turn, as uint32 arrays; null is empty."""
        group: list[list[str]] = []
        chars = 0
        for text in texts:
            group.append(CHUNK.findall(text or ""))
            chars += len(text or "")
            if chars > GROUP_CHARS:
                yield from self._ids(group)
                group, chars = [], 0
        yield from self._ids(group)

    def _ids(self, group: list[list[str]]) -> Iterator[np.ndarray]:
        if len(self.known) > KEPT_CHUNKS:
            self.known.clear()
        new = list(set().union(*group).difference(self.known))
        self.known.update(zip(new, self.encode(new), strict=True))
        get = self.known.__getitem__
        for chunks in group:
            yield np.frombuffer(b"".join(map(get, chunks)), dtype="<u4")

    def packed(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The ids of some texts after another, and how many each has; null is empty.

        Texts are split in Arrow, and Python only sees the distinct pieces.
        """
        sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < len(texts):
            before = sizes[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(sizes, before + 4 * GROUP_CHARS)))
            yield self._packed(pc.fill_null(texts.slice(at, to - at), ""))
            at = to

    def _packed(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if pc.any(pc.match_substring_regex(texts, NOT_SPACE)).as_py():
            ids = list(self.ids(texts.to_pylist()))
            return np.concatenate(ids), np.array([len(x) for x in ids])
        split = pc.utf8_split_whitespace(texts)
        pieces = split.flatten().dictionary_encode()
        if len(self.known) > KEPT_CHUNKS:
            self.known.clear()
        names = pieces.dictionary.to_pylist()
        new = [x for x in names if x not in self.known]
        self.known.update(zip(new, self.encode(new), strict=True))
        coded = [self.known[x] for x in names]
        length = np.array([len(x) // 4 for x in coded], np.int64)
        start = np.cumsum(length) - length
        at = pieces.indices.to_numpy()
        # Each piece's ids are a run in the table of distinct ones.
        runs = length[at]
        ends = np.append(0, np.cumsum(runs))
        place = np.arange(ends[-1]) + np.repeat(start[at] - ends[:-1], runs)
        edges = split.offsets.to_numpy() - split.offsets[0].as_py()
        return np.frombuffer(b"".join(coded), "<u4")[place], np.diff(ends[edges])
