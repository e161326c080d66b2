"""Token ids of whole Arrow columns for byte-level BPE vocabularies.

The vocabulary splits a text into pieces (words with their leading space, numbers, symbols) and
encodes each piece alone. A block of texts is therefore cut into pieces with numpy, and only its
distinct pieces are encoded. Texts with characters beyond Latin letters go to the encoder whole.
"""

from __future__ import annotations

import json
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken

from tagspark.llm import textbytes as tb

#: How the vocabulary splits a text into pieces.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_PIECES = 400_000
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)


def _classes() -> np.ndarray:
    table = np.full(256, _OTHER, np.uint8)
    table[65:91] = table[97:123] = table[128:] = _LETTER
    table[48:58] = _NUMBER
    table[9:14] = table[32] = _SPACE
    return table


_CLASS = _classes()
_ONE_LETTER = np.isin(np.arange(256), list(b"stmd"))


@lru_cache(maxsize=2)
def load(path: str) -> Encoder:
    """The encoder of a vocabulary file (JSON, byte-level BPE), once per process."""
    return Encoder(path)


class Encoder:
    def __init__(self, path: str):
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        byte = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
        with open(path, encoding="utf-8") as file:
            model = json.load(file)
        special = {x["content"]: x["id"] for x in model.get("added_tokens", ())}
        ranks = {bytes(byte[c] for c in piece): k for piece, k in model["model"]["vocab"].items() if piece not in special}
        self._encoding = tiktoken.Encoding("pieces", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})
        self._one_piece = self._encoding._core_bpe.encode_single_piece
        self._known: dict[int, bytes] = {}
        self._added = {content.encode(): k for content, k in special.items()}
        # Where two added tokens start at one place, the longer one counts.
        longest_first = sorted(self._added, key=len, reverse=True)
        self._find_added = re.compile(b"|".join(map(re.escape, longest_first)) or rb"(?!)")

    def encode_with_added(self, block: tb.Block) -> tuple[np.ndarray, np.ndarray]:
        """Like ``encode``, but the vocabulary's added tokens in a text keep their own ids."""
        raw = block.data.tobytes()
        if not self._find_added.search(raw):
            return self.encode(block)
        # Each added token and each stretch between them is encoded as a row of its own.
        starts, first, added = [], [], []
        for a, b in zip(block.starts.tolist(), block.ends.tolist()):
            first.append(len(starts))
            starts.append(a)
            for found in self._find_added.finditer(raw, a, b):
                added.append((len(starts), self._added[found[0]]))
                starts += found.span()
        starts = np.array(starts, np.int64)
        ids, offsets = self.encode(tb.Block(block.first_row, block.data, starts, np.append(starts[1:], len(raw))))
        keep, ids = np.ones(len(ids), bool), ids.copy()
        for row, k in added:
            ids[offsets[row]] = k
            keep[offsets[row] + 1 : offsets[row + 1]] = False
        return ids[keep], np.append(0, np.cumsum(keep))[offsets[[*first, len(starts)]]]

    def encode(self, block: tb.Block) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows, one after the other, and the offsets of the rows."""
        if not len(block.data):
            return np.zeros(0, np.uint32), np.zeros(len(block) + 1, np.int64)
        starts, whole = _piece_starts(block)
        ends = np.append(starts[1:], len(block.data))
        hashes, first, which = np.unique(tb.RollingHash(block.data).of(starts, ends), return_index=True, return_inverse=True)
        if len(self._known) > CACHED_PIECES:
            self._known.clear()
        raw, known, ids = block.data.tobytes(), self._known, []
        for key, a, b, unsplit in zip(hashes.tolist(), starts[first].tolist(), ends[first].tolist(), whole[first].tolist()):
            found = known.get(key)
            if found is None:
                if unsplit:
                    found = array("I", self._encoding.encode_ordinary(raw[a:b].decode())).tobytes()
                else:
                    found = known[key] = array("I", self._one_piece(raw[a:b])).tobytes()
            ids.append(found)
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        distinct = np.frombuffer(b"".join(ids), np.uint32)
        begins = np.cumsum(sizes) - sizes
        each = sizes[which]
        total = np.concatenate([[0], np.cumsum(each)])
        take = np.repeat(begins[which] - total[:-1], each) + np.arange(total[-1])
        return distinct[take], total[np.searchsorted(starts, np.append(block.starts, len(block.data)))]


def _piece_starts(block: tb.Block) -> tuple[np.ndarray, np.ndarray]:
    """Where pieces start, and which of them are whole rows to be split by the encoder."""
    data, kind = block.data, _CLASS[block.data]
    filled = block.starts < block.ends
    row_start, row_end = block.starts[filled], block.ends[filled]
    edge = np.zeros(len(data) + 1, bool)
    edge[row_start] = edge[-1] = True
    start = edge.copy()
    start[1:-1] |= kind[1:] != kind[:-1]

    # The last white space before other characters: a space joins them, another stands alone.
    after = np.flatnonzero(start[1:-1] & ~edge[1:-1] & (kind[:-1] == _SPACE) & (kind[1:] != _SPACE)) + 1
    start[after - 1] = True
    start[after[data[after - 1] == 32]] = False

    # An apostrophe that starts a piece takes a contraction's letters along.
    padded = np.concatenate([data, np.zeros(3, np.uint8)])
    at = np.flatnonzero((data == 39) & start[:-1])
    at = at[~edge[at + 1]]
    one = at[_ONE_LETTER[padded[at + 1]]]
    pair = padded[at + 1].astype(np.int64) << 8 | padded[at + 2]
    two = at[np.isin(pair, [int.from_bytes(x, "big") for x in (b"re", b"ve", b"ll")]) & ~edge[np.minimum(at + 2, len(data))]]
    for found, length in ((one, 2), (two, 3)):
        start[found + 1] = False
        later = found + length
        later = later[later < len(data)]
        start[later[kind[later] == _LETTER]] = True

    # Only letters U+00C0 to U+023F are known to the classes; rows with others stay whole.
    lead = (data >= 0xC3) & (data <= 0xC8)
    sign = np.zeros(len(data), bool)
    sign[:-1] = (data[:-1] == 0xC3) & ((data[1:] == 0x97) | (data[1:] == 0xB7))
    odd = np.concatenate([[0], np.cumsum((data >= 0x80).astype(np.int64) - 2 * lead + 1000 * sign)])
    strange = odd[row_end] != odd[row_start]
    for a, b in zip(row_start[strange], row_end[strange]):
        start[a + 1 : b] = False
    start[row_start] = True
    starts = np.flatnonzero(start[:-1])
    return starts, np.isin(starts, row_start[strange])
