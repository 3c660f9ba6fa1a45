"""Texts to token ids by way of their pieces, each different piece encoded once.

Tokenizers encode the pieces (words) of a text separately, and corpora repeat
their words, so a task keeps the ids of the pieces it has met. The table is
emptied when it has more than ``MOST_PIECES`` or ``MOST_IDS``; that costs time,
not results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from aerolog.llm.flattext import gather, per_text

MOST_PIECES, MOST_IDS = 400_000, 8_000_000


class _Numbers(dict):
    """Numbers pieces in order of appearance."""

    def __missing__(self, piece):
        self[piece] = number = len(self)
        return number


class PieceTable:
    """``encode`` takes a list of new pieces and returns all their ids, with the number of ids of each."""

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        self.encode = encode
        self.clear()

    def clear(self) -> None:
        self.numbers = _Numbers()
        self.ids, self.starts, self.lengths = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def ids_of(self, texts: Iterable[Sequence[str]]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, given as lists of pieces, back to back, and the number of ids of each text."""
        texts = list(texts)
        first = np.append(0, np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts))))
        return self._ids(self._numbered(chain.from_iterable(texts), int(first[-1])), first)

    def ids_of_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The same for texts whose pieces are the words between single spaces. Null counts as empty."""
        words = pc.split_pattern(pc.fill_null(texts, ""), " ")
        first = words.offsets.to_numpy().astype(np.int64)
        different = words.flatten().dictionary_encode()
        numbers = self._numbered(different.dictionary.to_pylist(), len(different.dictionary))
        return self._ids(numbers[different.indices.to_numpy()], first - first[0])

    def _numbered(self, pieces: Iterable[str], count: int) -> np.ndarray:
        """The pieces' numbers in the table; new ones are encoded."""
        if len(self.numbers) > MOST_PIECES or len(self.ids) > MOST_IDS:
            self.clear()
        known = len(self.numbers)
        every = np.fromiter(map(self.numbers.__getitem__, pieces), np.int64, count)
        if len(self.numbers) > known:
            ids, lengths = self.encode(list(islice(self.numbers, known, None)))
            starts = len(self.ids) + np.cumsum(lengths) - lengths
            self.ids = np.concatenate([self.ids, ids.astype(np.uint32)])
            self.starts, self.lengths = np.concatenate([self.starts, starts]), np.concatenate([self.lengths, lengths])
        return every

    def _ids(self, every: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        lengths = self.lengths[every]
        return gather(self.ids, self.starts[every], lengths), per_text(lengths, first)
