"""Words of many texts at once, as numpy arrays over the bytes of an Arrow batch.

Tasks get Arrow batches of texts. The helpers here look at the UTF-8 bytes of
all texts of a batch together: where words start and end, which words belong
to which text, and a 64-bit hash of every word. No Python object is made for
a word. Work goes in blocks of bounded size, so memory does not depend on
how many rows Spark puts in a batch; a text longer than a block is a block
of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 21
PIECE_WORDS = 1 << 14
#: Bytes of a word that are looked at for all words together; the rest of longer ones is done one by one.
TOGETHER = 32


def byte_class(separators: bytes) -> np.ndarray:
    """For each byte value, whether it belongs to words, given those that part them."""
    inside = np.ones(256, dtype=bool)
    inside[np.frombuffer(separators, np.uint8)] = False
    return inside


#: Words are whatever ASCII white space parts.
BLANK_PARTED = byte_class(b" \t\n\v\f\r")
#: Words are ASCII letters and digits and all bytes of other characters.
ALPHANUMERIC = byte_class(bytes(b for b in range(128) if not chr(b).isalnum()))
#: A-Z become a-z, other bytes stay.
ASCII_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)

_MIX = np.uint64(0xFF51AFD7ED558CCD)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BYTE_VALUES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, in place."""
    h ^= h >> np.uint64(33)
    h *= _MIX
    h ^= h >> np.uint64(29)
    return h


class Texts:
    """A block of texts: ``rows`` (the Arrow rows), their bytes, and their words."""

    def __init__(self, rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray):
        self.rows, self.data, self.offsets = rows, data, offsets

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def split(self, inside: np.ndarray) -> Texts:
        """Find the words: ``starts``, ``ends`` (bytes) and ``first`` (each text's first word, and the end)."""
        data, cuts = self.data, self.offsets
        n = len(data)
        here = inside[data]
        begin, end = np.zeros(n + 1, bool), np.zeros(n + 1, bool)
        begin[:n] = here
        end[1:] = here
        begin[1:n] &= ~here[:-1]
        end[1:n] &= ~here[1:]
        edge = cuts[cuts < n]
        begin[edge] = here[edge]
        edge = cuts[cuts > 0]
        end[edge] = here[edge - 1]
        self.starts, self.ends = np.flatnonzero(begin), np.flatnonzero(end)
        self.first = np.searchsorted(self.starts, cuts)
        return self

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        """For each word, the number of its text in this block."""
        return np.repeat(np.arange(len(self)), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes, the same in every task."""
        out = np.empty(len(self.starts), np.uint64)
        for a in range(0, len(out), PIECE_WORDS):
            s, e = self.starts[a : a + PIECE_WORDS], self.ends[a : a + PIECE_WORDS]
            base = s[0]
            up, down = _powers(int(e[-1] - base) + 1)
            sums = np.zeros(int(e[-1] - base) + 1, np.uint64)
            np.cumsum(_BYTE_VALUES[self.data[base : e[-1]]] * up[: len(sums) - 1], out=sums[1:])
            out[a : a + PIECE_WORDS] = (sums[e - base] - sums[s - base]) * down[s - base]
        return mix(out)


def word_numbers(text: Texts) -> np.ndarray:
    """A number (from 0) for each word of split texts: equal for equal words, and for no others."""
    number, found = pd.factorize(text.hashes())
    first = np.zeros(len(found), np.int64)
    first[number[::-1]] = np.arange(len(number))[::-1]
    starts, sizes = text.starts, text.ends - text.starts
    like = first[number]  # the word that each is held to equal
    same = sizes == sizes[like]
    eight = np.ndarray(len(text.data) + 1, "<u8", np.append(text.data, np.zeros(8, np.uint8)), strides=(1,))  # the bytes from each place on
    left = np.flatnonzero(same & (like != np.arange(len(like))))
    at = 0
    while len(left) and at < TOGETHER:
        same[left] &= (eight[starts[left] + at] ^ eight[starts[like[left]] + at]) & _FIRST_BYTES[np.minimum(sizes[left] - at, 8)] == 0
        at += 8
        left = left[sizes[left] > at]
    word = lambda i: text.data[starts[i] : starts[i] + sizes[i]].tobytes()
    for i in left.tolist():
        same[i] &= word(i) == word(like[i])
    if not same.all():  # different words with one hash
        seen: dict[bytes, int] = {}
        number = np.array([seen.setdefault(word(i), len(seen)) for i in range(len(sizes))])
    return number


_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_TABLES = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> list[np.ndarray]:
    """At least n powers of the hash's odd multiplier and of its inverse modulo 2**64."""
    if len(_TABLES[0]) < n:
        size = 1 << (n - 1).bit_length()
        for i, x in enumerate((int(_STEP), pow(int(_STEP), -1, 1 << 64))):
            factors = np.full(size, x, np.uint64)
            factors[0] = 1
            _TABLES[i] = np.cumprod(factors)
    return _TABLES


def runs(hashes: np.ndarray, k: int) -> np.ndarray:
    """A hash of every k consecutive values (also across texts; see ``whole``)."""
    n = max(0, len(hashes) - k + 1)
    out = np.zeros(n, np.uint64)
    for i in range(k):
        out *= _STEP
        out += hashes[i : i + n]
    return mix(out)


def whole(text_of_word: np.ndarray, k: int) -> np.ndarray:
    """Which of the runs of k consecutive words lie within one text."""
    n = max(0, len(text_of_word) - k + 1)
    return text_of_word[:n] == text_of_word[k - 1 : k - 1 + n]


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = BLOCK_BYTES) -> Iterator[Texts]:
    """Cut Arrow batches into blocks of about ``size`` bytes of ``column`` (null: empty text)."""
    for batch in batches:
        texts = pc.fill_null(batch.column(batch.schema.names.index(column)).cast(pa.large_string()), "")
        if not len(texts):
            continue
        _, places, values = texts.buffers()
        at = np.frombuffer(places, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(values, np.uint8) if values is not None and values.size else np.zeros(0, np.uint8)
        i = 0
        while i < len(texts):
            j = max(i + 1, int(np.searchsorted(at, at[i] + size, side="right")) - 1)
            yield Texts(batch.slice(i, j - i), data[at[i] : at[j]], at[i : j + 1] - at[i])
            i = j
