"""Words, their hashes and runs of words for a whole batch of texts at once.

Texts arrive as an Arrow array, whose bytes lie end to end. Word breaks are
single bytes in UTF-8, so NumPy finds all words of a batch without a Python
step per word. Batches are cut into chunks of about a megabyte, which keeps
memory small; only a text longer than that makes a larger chunk.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Bytes of words: all but space, tab, line feed, vertical tab, form feed and carriage return.
IN_WORD = ~_SPACE
#: Bytes of lines: all but line feed.
IN_LINE = np.arange(256) != 0x0A

_LOWER = np.arange(256)
_LOWER[65:91] += 32
_DRAWS = np.random.default_rng(20240115).integers(1, 2**63, 256, np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_UNBASE = np.uint64(pow(int(_BASE), -1, 2**64))
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power(length: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < length:
        for k, base in enumerate((_BASE, _UNBASE)):
            steps = np.full(length, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0][:length], _powers[1][:length]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread each 64-bit number over all its bits (the finalizer of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def chunks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The bytes of some texts end to end, and where each starts and the last ends. Null texts are empty."""
    texts = pc.fill_null(texts, "")
    if not len(texts):
        return
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    bounds = np.frombuffer(texts.buffers()[1], kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + CHUNK_BYTES, "right")) - 1)
        yield data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]
        first = last


def substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """The hash of every substring of so many bytes, by its start."""
    if len(data) < length:
        return np.zeros(0, np.uint64)
    power, unpower = _power(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_DRAWS[data] * power[:-1], out=sums[1:])
    return mixed((sums[length:] - sums[:-length]) * unpower[: len(data) - length + 1])


class Runs:
    """The words of a chunk of texts (or its lines, with another set of bytes), in order.

    starts, ends: byte positions; first: index of each text's first word, and
    the number of words at the end; hashes: 64 bits per word, the same for
    equal words in any text.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray, inside: np.ndarray = IN_WORD, lower: bool = False):
        here = inside[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[bounds] = True
        before = np.empty(len(data), bool)
        before[:1], before[1:] = False, here[:-1]
        after = np.empty(len(data), bool)
        after[-1:], after[:-1] = False, here[1:]
        self.starts = np.flatnonzero(here & (~before | edge[:-1]))
        self.ends = np.flatnonzero(here & (~after | edge[1:])) + 1
        self.first = np.searchsorted(self.starts, bounds)
        self.text = np.repeat(np.arange(len(bounds) - 1), np.diff(self.first))
        power, unpower = _power(len(data) + 1)
        draws = _DRAWS[_LOWER] if lower else _DRAWS
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(draws[data] * power[:-1], out=sums[1:])
        self.hashes = mixed((sums[self.ends] - sums[self.starts]) * unpower[self.starts])

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Index of the first word, and hash, of every run of so many words within one text."""
        n = max(0, len(self.starts) - length + 1)
        at = np.flatnonzero(self.text[:n] == self.text[length - 1 :][:n])
        combined = np.zeros(len(at), np.uint64)
        for k in range(length):
            combined = combined * _BASE + self.hashes[at + k]
        return at, mixed(combined)


def per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many flags are set between each bound and the next."""
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return np.diff(sums[bounds])


def repeats(text: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Flags for what occurs twice or more in its text, and for all occurrences but the first."""
    keys = mixed(hashes + text.astype(np.uint64) * _BASE)
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    again = np.zeros(len(keys), bool)
    again[order[1:][same]] = True
    twice = again.copy()
    twice[order[:-1][same]] = True
    return twice, again
