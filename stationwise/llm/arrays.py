"""NumPy building blocks for the work that a task does on a batch of texts."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sized
from typing import NamedTuple

import numpy as np
import pyarrow as pa

WHITE_SPACE = b" \t\n\v\f\r"
# Texts are worked through in parts of this size, as each byte needs tens of bytes meanwhile.
PART_BYTES = 1 << 19

_NOT_SPACE = bytes(byte not in WHITE_SPACE for byte in range(256))
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB


class Words(NamedTuple):
    """Word `i` is `data[starts[i]:ends[i]]`; text `t` has words `offsets[t]:offsets[t + 1]`."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


class TextBatch(NamedTuple):
    """Byte strings laid end to end: text `t` is `data[offsets[t]:offsets[t + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, array: pa.Array) -> TextBatch:
        """A view of an Arrow array of strings or byte strings."""
        array = array.cast(pa.large_binary())
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def to_arrow(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self.offsets) - 1, buffers)

    def to_list(self) -> list[bytes]:
        return self.to_arrow().to_numpy(zero_copy_only=False).tolist()

    def parts(self, max_bytes: int = PART_BYTES) -> Iterator[tuple[slice, TextBatch]]:
        """Runs of whole texts, each with its rows. Only a single text may exceed `max_bytes`."""
        first = 0
        while first < len(self.offsets) - 1:
            fitting = (
                np.searchsorted(self.offsets, self.offsets[first] + max_bytes, "right")
                - 1
            )
            past = max(first + 1, fitting)
            offsets = self.offsets[first : past + 1]
            data = self.data[offsets[0] : offsets[-1]]
            yield slice(first, past), TextBatch(data, offsets - offsets[0])
            first = past

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> TextBatch:
        """Copies of `data[start:end]`, which may overlap."""
        return TextBatch(
            self.data[concat_ranges(starts, ends)], lengths_to_offsets(ends - starts)
        )

    def words(self, in_word: bytes = _NOT_SPACE) -> Words:
        """The longest runs of bytes for which the 256 flags of `in_word` are set."""
        inside = np.frombuffer(self.data.tobytes().translate(in_word), bool)
        joined = np.zeros(len(inside) + 1, bool)
        joined[1:-1] = inside[:-1] & inside[1:]
        joined[self.offsets] = False
        starts = np.flatnonzero(inside & ~joined[:-1])
        ends = np.flatnonzero(inside & ~joined[1:]) + 1
        return Words(starts, ends, np.searchsorted(starts, self.offsets))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several runs starts when they are laid end to end, then their total."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """For every item of the runs that `offsets` delimit, the number of its run."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Every `arange(start, end)`, laid end to end."""
    offsets = lengths_to_offsets(ends - starts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Which values differ from the one before; the first always does."""
    heads = np.ones(len(values), bool)
    heads[1:] = values[1:] != values[:-1]
    return heads


def adjacent_duplicate_mask(heads: np.ndarray) -> np.ndarray:
    """Given `run_heads`, which values equal a neighbour."""
    return ~(heads & np.roll(heads, -1))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values, one to one."""
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


def make_span_hasher(values: np.ndarray, seed: int = 0) -> Callable[..., np.ndarray]:
    """A function of (starts, ends) that hashes each `values[start:end]` in constant time."""
    base = _GOLDEN * (8 * seed + 1) % 2**64
    powers = np.cumprod(np.full(len(values), base, np.uint64))
    inverses = np.cumprod(np.full(len(values) + 1, pow(base, -1, 2**64), np.uint64))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers + powers, out=sums[1:])
    return lambda starts, ends: mix64((sums[ends] - sums[starts]) * inverses[starts])


def hashed_words(texts: TextBatch) -> tuple[Words, np.ndarray]:
    """The words, and the hash of each with A-Z lower-cased."""
    words = texts.words()
    lowered = np.frombuffer(texts.data.tobytes().lower(), np.uint8)
    return words, make_span_hasher(lowered)(words.starts, words.ends)


class MinimizerRuns(NamedTuple):
    """Runs of neighbouring windows with one `minimizer`; together they cover `start:end`."""

    minimizer: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray


def minimizer_runs(
    values: np.ndarray, offsets: np.ndarray, window: int, gram: int
) -> MinimizerRuns:
    """Group all windows within the sequences that `offsets` delimit by their least gram hash.

    That minimizer follows from a window's contents alone, so equal windows have the same one
    wherever they stand. Neighbouring windows mostly share theirs, which makes the runs few.
    """
    count = len(values) - window + 1
    if count <= 0:
        return MinimizerRuns(np.zeros(0, np.uint64), *np.zeros((3, 0), np.int64))
    least = make_span_hasher(values)(slice(None, -gram), slice(gram, None))
    reach = 1
    while len(least) > count:
        step = min(reach, len(least) - count)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    edges = np.append(run_start_mask(least), True)
    edges[np.clip([offsets, offsets - window + 1], 0, count)] = True
    edges = np.flatnonzero(edges)
    start, end = edges[:-1], edges[1:] + window - 1
    row = np.searchsorted(offsets, start, "right") - 1
    whole = end <= offsets[row + 1]
    return MinimizerRuns(least[start[whole]], row[whole], start[whole], end[whole])


def batch_by_size[Part: Sized](
    parts: Iterable[Part], size: int
) -> Iterator[list[Part]]:
    """Gather consecutive parts until their lengths add up to `size`."""
    lot, filled = [], 0
    for part in parts:
        lot.append(part)
        filled += len(part)
        if filled >= size:
            yield lot
            lot, filled = [], 0
    if filled:
        yield lot
