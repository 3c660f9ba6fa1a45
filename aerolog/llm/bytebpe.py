"""Byte-level byte-pair encoding of texts, and decoding.

A text is split by a pattern; in each piece the pair of neighbouring tokens
with the lowest rank, the leftmost of equals, is merged until no pair has a
rank. A segment tree over the piece's byte positions keeps that pair at its
root: a merge changes three leaves (the merged token's pair, the one before
it, and the swallowed token's) and their ancestors, so a piece of n bytes takes
O(n log n) steps however long it is. Pieces of similar length are merged side
by side, one numpy operation for all of them.

Defined cases: a null or empty text has no tokens. Strings that look like
special tokens are ordinary text. Repeated rows are encoded alike.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from aerolog.llm.flattext import binary_column, flat, gather, slices
from aerolog.llm.pieces import PieceTable
from aerolog.llm.rows import free_name, schema_with

# How texts are split for this family of vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

NO_PAIR = np.int64(1) << np.int64(62)
PLACE_BITS = 40  # a tree's value: a pair's rank above the place of its left token


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks from a file of ``base64 rank`` lines."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class PairRanks:
    """The rank of any two neighbouring tokens, which is also the id of their merger."""

    def __init__(self, ranks: dict[bytes, int]):
        found = {
            (ranks[token[:i]] << 32) | ranks[token[i:]]: rank
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        }
        keys = np.fromiter(found, np.int64, len(found))
        order = np.argsort(keys)
        self.keys = np.append(keys[order], np.iinfo(np.int64).max)
        self.ranks = np.append(np.fromiter(found.values(), np.int64, len(found))[order], 0)

    def keyed(self, left: np.ndarray, right: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Tree values for the pairs; negative ids stand for no neighbour."""
        pair = (left << 32) | right
        at = np.searchsorted(self.keys, pair)
        good = (self.keys[at] == pair) & (left >= 0) & (right >= 0)
        return np.where(good, (self.ranks[at] << PLACE_BITS) | place, NO_PAIR)


def merge_pieces(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, byte_ids: np.ndarray, pairs: PairRanks) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the pieces (all of at least one byte), back to back, and the number of ids of each."""
    n, longest = len(starts), int(lengths.max())
    width = 1 << max(1, int(longest - 1).bit_length())
    place = np.arange(width)
    inside = place < lengths[:, None]
    ids = np.full((n, width + 2), -1, np.int64)  # a place to either side stands for the ends
    ids[:, 1:-1][inside] = byte_ids[gather(data, starts, lengths)]
    after = np.tile(np.arange(1, width + 3), (n, 1))
    before = after - 2
    tree = np.full((n, 2 * width), NO_PAIR)
    tree[:, width:] = pairs.keyed(ids[:, 1:-1], ids[:, 2:], place + 1)
    half = width
    while half > 1:
        half //= 2
        tree[:, half : 2 * half] = np.minimum(tree[:, 2 * half : 4 * half : 2], tree[:, 2 * half + 1 : 4 * half : 2])
    live = np.flatnonzero(tree[:, 1] < NO_PAIR)
    while len(live):
        best = tree[live, 1]
        at = best & ((1 << PLACE_BITS) - 1)
        gone = after[live, at]
        right, left = after[live, gone], before[live, at]
        merged = best >> PLACE_BITS
        ids[live, at], ids[live, gone] = merged, -1
        after[live, at], before[live, np.minimum(right, width + 1)] = right, at
        # Three leaves change: the pairs that start at, before and in what was merged.
        leaf = np.stack([at, np.maximum(left, 1), gone])
        value = np.stack([
            pairs.keyed(merged, ids[live, np.minimum(right, width + 1)], at),
            pairs.keyed(ids[live, np.maximum(left, 0)], merged, left),
            np.full(len(live), NO_PAIR),
        ])
        value[1] = np.where(left < 1, np.where(at == 1, value[0], tree[live, width]), value[1])
        node = leaf - 1 + width
        tree[live, node[2]], tree[live, node[1]] = value[2], value[1]
        tree[live, node[0]] = value[0]
        while node[0, 0] > 1:
            node >>= 1
            tree[live, node] = np.minimum(tree[live, 2 * node], tree[live, 2 * node + 1])
        live = live[tree[live, 1] < NO_PAIR]
    kept = ids[:, 1:-1] >= 0
    return ids[:, 1:-1][kept], kept.sum(axis=1)


class Encoder:
    """Encodes pieces by the ranks; many at a time."""

    # Leaves of all trees that are merged side by side.
    LEAVES = 1 << 18

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.pairs = ranks, PairRanks(ranks)
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int64)

    def __call__(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The pieces' ids, back to back, and the number of ids of each piece."""
        raw = [piece.encode() for piece in pieces]
        whole = np.array([self.ranks.get(piece, -1) for piece in raw], np.int64)
        data, lengths = np.frombuffer(b"".join(raw), np.uint8), np.array(list(map(len, raw)), np.int64)
        starts = np.cumsum(lengths) - lengths
        split = np.flatnonzero(whole < 0)
        split = split[np.argsort(lengths[split], kind="stable")]
        counts = np.ones(len(raw), np.int64)
        parts = [(np.flatnonzero(whole >= 0), whole[whole >= 0])]
        done = 0
        while done < len(split):
            # The next pieces, shortest first, as many as there is room for.
            width = 1 << int(lengths[split[done]] - 1).bit_length()
            stop = min(done + max(1, self.LEAVES // width), int(np.searchsorted(lengths[split], width, "right")))
            now = split[done:stop]
            ids, counts[now] = merge_pieces(data, starts[now], lengths[now], self.byte_ids, self.pairs)
            parts.append((now, ids))
            done = stop
        # Back into the order of the pieces.
        order, ids = np.concatenate([p for p, _ in parts]), np.concatenate([i for _, i in parts])
        at = np.empty(len(raw), np.int64)
        at[order] = np.cumsum(counts[order]) - counts[order]
        return gather(ids, at, counts), counts


def _with_column(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*batch.columns, values], names=[*batch.schema.names, name])


def encode(docs: DataFrame, rank_file: str, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """``docs`` with the ids of each whole text, as little-endian unsigned 32-bit integers in one binary value."""
    ids_col = free_name(docs, ids_col)
    ranks = read_ranks(rank_file)

    def run(batches):
        table, split = PieceTable(Encoder(ranks)), regex.compile(SPLIT_PATTERN).findall
        for batch in slices(batches, text_col):
            ids, counts = table.ids_of(split(text or "") for text in batch.column(text_col).to_pylist())
            yield _with_column(batch, ids_col, binary_column(ids.astype("<u4"), np.append(0, np.cumsum(counts)) * 4))

    return docs.mapInArrow(run, schema_with(docs, ids_col, T.BinaryType()))


def decode(docs: DataFrame, rank_file: str, ids_col: str = "token_ids", bytes_col: str = "decoded") -> DataFrame:
    """``docs`` with the bytes that the ids stand for; null ids give none."""
    bytes_col = free_name(docs, bytes_col)
    tokens = sorted((rank, token) for token, rank in read_ranks(rank_file).items())

    def run(batches):
        lengths = np.zeros(tokens[-1][0] + 1, np.int64)
        lengths[[rank for rank, _ in tokens]] = [len(token) for _, token in tokens]
        starts, data = np.cumsum(lengths) - lengths, np.frombuffer(b"".join(token for _, token in tokens), np.uint8)
        for batch in slices(batches, ids_col):
            raw, offsets = flat(batch.column(ids_col))
            ids = np.frombuffer(raw.tobytes(), "<u4")
            ends = np.append(0, np.cumsum(lengths[ids]))
            yield _with_column(batch, bytes_col, binary_column(gather(data, starts[ids], lengths[ids]), ends[offsets // 4]))

    return docs.mapInArrow(run, schema_with(docs, bytes_col, T.BinaryType()))
