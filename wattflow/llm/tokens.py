"""Token ids of whole text columns for byte-level BPE vocabularies.

The vocabulary's split pattern never joins text across the start of a blank
run or before its last blank, so a text can be cut there and its units (a word
with its leading blank, mostly) encoded one by one.  Each distinct unit is
encoded once and looked up afterwards, which is several times faster than
encoding every text.  New units are encoded with tiktoken over the same
vocabulary (the same ids at under half the cost); units that may hold a special
token are left to the ``tokenizers`` library.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from wattflow.llm.textcols import _BYTE_CODE, BLANKS, span_hashes, text_bytes

VOCABULARY = "byte_bpe_50k.json"
MAX_UNITS = 1_000_000        # distinct units remembered by a worker, about 25 bytes each
LONGEST_KEPT = 64            # bytes of a unit worth remembering


def vocabulary_text(path: str | None = None) -> str:
    """The tokenizer file as text, to be shipped to tasks; by default from ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


# How byte-level vocabularies split text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _letter_bytes() -> dict[str, int]:
    """Which byte each letter of a byte-level vocabulary stands for.

    Visible Latin-1 characters stand for themselves, the other bytes for U+0100 onwards.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


@dataclass
class Tokens:
    """Ids of some rows and each row's range of them."""

    ids: np.ndarray
    first: np.ndarray


def _wide_blank_rows(data: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Rows with blanks beyond ASCII, whose runs cannot be cut at ASCII blanks."""
    if len(data) < 2:
        return np.zeros(0, np.int64)
    a, b = data[:-1], data[1:]
    at = np.flatnonzero(((a == 0xC2) & ((b == 0x85) | (b == 0xA0))) | ((a == 0xE1) & (b == 0x9A))
                        | ((a == 0xE2) & ((b == 0x80) | (b == 0x81))) | ((a == 0xE3) & (b == 0x80)))
    return np.unique(np.searchsorted(rows, at, side="right") - 1)


def unit_starts(data: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Byte offsets at which texts can be cut without changing their tokens."""
    blank = BLANKS[data]
    cut = np.zeros(len(data), dtype=bool)
    cut[1:] = blank[1:] & ~blank[:-1]                                  # a run of blanks starts
    last = blank.copy()                                                # its last one before a word
    last[:-1] &= ~blank[1:]
    last[-1:] = False
    ends = rows[1:] - 1
    last[ends[ends >= 0]] = False
    cut |= last
    cut[1:] |= ~blank[1:] & blank[:-1] & (data[:-1] != 0x20)           # a word after another blank
    for row in _wide_blank_rows(data, rows):
        cut[rows[row]:rows[row + 1]] = False
    starts = rows[:-1]
    cut[starts[starts < len(data)]] = True
    return np.flatnonzero(cut)


class ColumnTokenizer:
    """Encodes Arrow string columns with a ``tokenizers`` vocabulary."""

    def __init__(self, vocabulary: str):
        import tiktoken
        from tokenizers import Tokenizer
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(vocabulary)
        parsed = json.loads(vocabulary)
        sizes = {i: len(token) for token, i in parsed["model"]["vocab"].items()}   # one character a byte
        sizes |= {t["id"]: len(t["content"].encode()) for t in parsed["added_tokens"]}
        self.token_bytes = np.zeros(max(sizes) + 1, dtype=np.int64)
        self.token_bytes[list(sizes)] = list(sizes.values())
        letters = _letter_bytes()
        ranks = {bytes(letters[c] for c in token): i for token, i in parsed["model"]["vocab"].items()
                 if all(c in letters for c in token)}
        self.special = [t["content"] for t in parsed["added_tokens"]]
        self.fast = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._forget()

    def _unit_ids(self, unit: str) -> list[int]:
        if any(s in unit for s in self.special):
            return self.tokenizer.encode(unit, add_special_tokens=False).ids
        return self.fast.encode_ordinary(unit)

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.offset, self.count = np.zeros(0, np.int64), np.zeros(0, np.int32)
        self.flat = np.zeros(0, np.int32)

    def _lookup(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        """Offset and count of each unit's ids, and the ids they point into."""
        at = np.minimum(np.searchsorted(self.known, hashes), max(len(self.known) - 1, 0))
        hit = self.known[at] == hashes if len(self.known) else np.zeros(len(hashes), dtype=bool)
        offset, count = np.zeros(len(hashes), np.int64), np.zeros(len(hashes), np.int64)
        offset[hit], count[hit] = self.offset[at[hit]], self.count[at[hit]]
        new = np.flatnonzero(~hit)
        if not len(new):
            return offset, count, self.flat
        new = new[np.argsort(ends[new] - starts[new] > LONGEST_KEPT, kind="stable")]
        body = data.tobytes()
        units = [body[s:e].decode("utf-8", "replace") for s, e in zip(starts[new].tolist(), ends[new].tolist())]
        encoded = [self._unit_ids(unit) for unit in units]
        count[new] = [len(ids) for ids in encoded]
        offset[new] = len(self.flat) + np.concatenate([[0], np.cumsum(count[new])[:-1]])
        flat = np.concatenate([self.flat, np.array([i for ids in encoded for i in ids], dtype=np.int32)])
        short = np.sort(new[ends[new] - starts[new] <= LONGEST_KEPT])
        if len(self.known) + len(short) > MAX_UNITS:
            self._forget()
        elif len(short):
            place = np.searchsorted(self.known, hashes[short])
            self.known = np.insert(self.known, place, hashes[short])
            self.offset = np.insert(self.offset, place, offset[short])
            self.count = np.insert(self.count, place, count[short])
            self.flat = flat[:int((offset[short] + count[short]).max())]
        return offset, count, flat

    def encode(self, column: pa.Array) -> Tokens:
        """Ids of each text as the vocabulary's library gives them, without added special tokens."""
        data, rows = text_bytes(column)
        if not len(data):
            return Tokens(np.zeros(0, np.int32), np.zeros(len(rows), np.int64))
        starts = unit_starts(data, rows)
        ends = np.append(starts[1:], len(data))
        hashes, one, unit = np.unique(span_hashes(_BYTE_CODE[data], starts, ends, "byte"),
                                      return_index=True, return_inverse=True)
        offset, count, flat = self._lookup(hashes, data, starts[one], ends[one])
        n = count[unit]
        upto = np.concatenate([[0], np.cumsum(n)])
        ids = flat[np.repeat(offset[unit] - upto[:-1], n) + np.arange(upto[-1])]
        return Tokens(ids, upto[np.searchsorted(starts, rows)])


_LOADED: dict[int, ColumnTokenizer] = {}


def column_tokenizer(vocabulary: str) -> ColumnTokenizer:
    """The worker's tokenizer for a vocabulary; its memory of units outlives a task."""
    key = hash(vocabulary)
    if key not in _LOADED:
        _LOADED[key] = ColumnTokenizer(vocabulary)
    return _LOADED[key]
