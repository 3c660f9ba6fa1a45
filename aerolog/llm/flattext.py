"""Vectorized work on many texts at once, as one flat array of UTF-8 bytes.

An Arrow string column already stores its texts back to back; these helpers
view that buffer as a numpy array and find, hash and count spans of it (words,
lines, windows) without a Python object per span. Texts are taken in slices of
bounded size, so memory does not depend on the Arrow batch; one text is never
cut.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at once; numpy needs about 40 bytes of memory for each.
SLICE_BYTES = 2 << 20

MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
# Sums modulo 2**64 tell any two strings of this length apart unless they are
# made to collide; from 1,024 bytes on, simple patterns of two pieces would.
PIECE_BYTES = 256


def slices(batches, column: str, max_bytes: int = SLICE_BYTES):
    """Slices of the record batches whose ``column`` holds at most ``max_bytes`` (or is one row)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        row = 0
        while row < batch.num_rows:
            done = ends[row - 1] if row else 0
            stop = max(row + 1, int(np.searchsorted(ends, done + max_bytes, "right")))
            yield batch.slice(row, stop - row)
            row = stop


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes back to back, and each text's start with the total at the end. Null counts as empty."""
    column = pc.fill_null(column, b"" if pa.types.is_binary(column.type) else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A lookup table that is true for the bytes in the inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


def lower_ascii() -> np.ndarray:
    """A lookup table that maps A-Z to a-z and every other byte to itself."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of true bytes; a run never crosses from one text into the next."""
    if not len(inside):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    cuts = offsets[(offsets > 0) & (offsets < len(inside))]
    before = np.empty_like(inside)
    before[0], before[1:] = False, inside[:-1]
    before[cuts] = False
    after = np.empty_like(inside)
    after[-1], after[:-1] = False, inside[1:]
    after[cuts - 1] = False
    return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1


def line_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the lines between newlines, and each text's first line with the total at the end.

    An empty text has one empty line.
    """
    newlines = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([newlines + 1, offsets[:-1]]), kind="stable")
    # A line ends at its newline, or where its text ends.
    ends = np.sort(np.concatenate([newlines, offsets[1:]]), kind="stable")
    first = np.searchsorted(newlines, offsets, "left") + np.arange(len(offsets))
    return starts, ends, first


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads the information of 64-bit values over all their bits."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class SpanHasher:
    """64-bit hashes of any spans of a flat text, from one running sum over its bytes.

    Byte ``b`` at place ``i`` adds ``code[b] * m**i`` (modulo 2**64); a span's
    sum, divided by ``m**start``, depends on its bytes alone. A long span is
    hashed by pieces of ``PIECE_BYTES``, whose hashes are mixed with their
    place before they are added up. ``seed`` picks another, independent
    function.
    """

    def __init__(self, seed: int = 0, translate: np.ndarray | None = None):
        code = np.random.default_rng(1009 + seed).integers(1, 2**63, 256, dtype=np.int64).astype(np.uint64)
        self.code = code if translate is None else code[translate]
        self.multiplier = MULTIPLIERS[seed % 2]
        self.inverse = pow(self.multiplier, -1, 2**64)
        self.up = self.down = np.ones(1, np.uint64)

    def prefix(self, data: np.ndarray) -> np.ndarray:
        """Running sums, to be handed to ``spans``."""
        if len(self.up) <= len(data):
            n = max(len(data) + 1, SLICE_BYTES + 1)
            for name, factor in (("up", self.multiplier), ("down", self.inverse)):
                powers = np.full(n, np.uint64(factor))
                powers[0] = 1
                setattr(self, name, np.multiply.accumulate(powers))
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.code[data] * self.up[: len(data)], out=sums[1:])
        return sums

    def spans(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One hash for each span; equal bytes give equal hashes."""
        lengths = ends - starts
        hashes = mix((sums[ends] - sums[starts]) * self.down[starts] + lengths.astype(np.uint64))
        long = np.flatnonzero(lengths > PIECE_BYTES)
        if len(long):
            counts = -(-lengths[long] // PIECE_BYTES)
            first = np.cumsum(counts) - counts
            place = np.arange(counts.sum()) - np.repeat(first, counts)
            low = np.repeat(starts[long], counts) + place * PIECE_BYTES
            high = np.minimum(low + PIECE_BYTES, np.repeat(ends[long], counts))
            pieces = mix((sums[high] - sums[low]) * self.down[low])
            pieces = mix(pieces + place.astype(np.uint64) * np.uint64(self.multiplier))
            hashes[long] = mix(np.add.reduceat(pieces, first) + lengths[long].astype(np.uint64))
        return hashes


def term_finder():
    """A function from a flat text to the hashes of its words and each text's first word.

    A word is a run of ASCII letters, digits and characters beyond ASCII; A-Z count as a-z.
    """
    hasher = SpanHasher(translate=lower_ascii())
    inside = byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))

    def terms(data, offsets):
        starts, ends = runs(inside[data], offsets)
        return hasher.spans(hasher.prefix(data), starts, ends).view(np.int64), np.searchsorted(starts, offsets)

    return terms


def per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of ``values`` over each text, whose items are ``first[i]:first[i + 1]``."""
    sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[first[1:]] - sums[first[:-1]]


def binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Arrow binary values ``data[offsets[i]:offsets[i + 1]]``."""
    raw = np.ascontiguousarray(data).view(np.uint8)
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(raw)])


def gather(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The spans ``data[start:start + length]``, one after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return data[np.arange(total) + np.repeat(starts - ends + lengths, lengths)]
