"""Packing token sequences into windows by the sum-of-squares rule.

Every document is encoded and ends with an end id. Its full windows stand alone.
The rest is placed, as it arrives, into the fill level that makes the sum of the
squared numbers of partly filled windows per level smallest. Levels that occur
often are thereby used up, and hardly any window stays open. Windows still open
at the end of a task are filled up by cutting pieces of the emptiest ones. The
last one is stored as sequences whose lengths are powers of two, which need no padding.

Tasks pack on their own, without a shuffle. A null text is an empty document.
Repeated rows are packed as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from barflow.llm.encode import ID, encoder

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
# Sequence numbers of a task start here times its partition number.
TASK_SEQUENCES = 1 << 36

Piece = tuple[int | None, int, bytes, int]  # doc_id, start, ids, tokens of the document


class SumOfSquares:
    """Open windows by fill level; :attr:`levels` counts them."""

    def __init__(self, window: int, max_open: int = 4096):
        self.window, self.max_open = window, max_open
        self.levels = np.zeros(window + 1, np.int64)
        self.open: list[list[list[Piece]]] = [[] for _ in range(window + 1)]
        self.n_open = 0

    def place(self, piece: Piece) -> Iterator[list[Piece]]:
        """Put a piece of less than a window somewhere; yields the windows this closes."""
        size = len(piece[2]) // ID.itemsize
        levels = self.levels
        # Change of the sum of squares when a window goes from level h to h + size.
        change = 2 * levels[size:] + 1
        change[-1] = 0
        change[1:] += 1 - 2 * levels[1:self.window + 1 - size]
        change[1:][levels[1:self.window + 1 - size] == 0] = np.iinfo(np.int64).max
        level = len(change) - 1 - int(change[::-1].argmin())
        pieces = self._take(level) if level else []
        pieces.append(piece)
        if level + size == self.window:
            yield pieces
        else:
            self._put(level + size, pieces)
            if self.n_open > self.max_open:
                yield from self.fill_up(self.max_open // 2)

    def _take(self, level: int) -> list[Piece]:
        self.levels[level] -= 1
        self.n_open -= 1
        return self.open[level].pop()

    def _put(self, level: int, pieces: list[Piece]) -> None:
        self.levels[level] += 1
        self.n_open += 1
        self.open[level].append(pieces)

    def fill_up(self, keep: int = 0) -> Iterator[list[Piece]]:
        """Close the fullest windows with pieces of the emptiest until ``keep`` are open; the last by powers of two."""
        while self.n_open > max(keep, 1):
            full = int(np.flatnonzero(self.levels)[-1])
            pieces, free = self._take(full), self.window - full
            while free and self.n_open:
                low = int(np.flatnonzero(self.levels)[0])
                source = self._take(low)
                while source and free:
                    doc_id, start, ids, total = source.pop()
                    size = len(ids) // ID.itemsize
                    if size > free:
                        cut = (size - free) * ID.itemsize
                        source.append((doc_id, start, ids[:cut], total))
                        start, ids, size = start + size - free, ids[cut:], free
                    pieces.append((doc_id, start, ids, total))
                    free -= size
                    low -= size
                if source:
                    self._put(low, source)
            if free:
                self._put(self.window - free, pieces)
            else:
                yield pieces
        if not keep and self.n_open:
            yield from self._powers(self._take(int(np.flatnonzero(self.levels)[0])))

    def _powers(self, pieces: list[Piece]) -> Iterator[list[Piece]]:
        left = sum(len(p[2]) for p in pieces) // ID.itemsize
        pieces = pieces[::-1]
        while left:
            free = 1 << (left.bit_length() - 1)
            left -= free
            own = []
            while free:
                doc_id, start, ids, total = pieces.pop()
                size = min(free, len(ids) // ID.itemsize)
                own.append((doc_id, start, ids[:size * ID.itemsize], total))
                if size * ID.itemsize < len(ids):
                    pieces.append((doc_id, start + size, ids[size * ID.itemsize:], total))
                free -= size
            yield own


def pack(documents: Iterable[tuple[int | None, bytes]], window: int) -> Iterator[list[Piece]]:
    """Sequences of pieces for (doc_id, ids)."""
    packer, step = SumOfSquares(window), window * ID.itemsize
    for doc_id, ids in documents:
        total, whole = len(ids) // ID.itemsize, len(ids) - len(ids) % step
        for at in range(0, whole, step):
            yield [(doc_id, at // ID.itemsize, ids[at:at + step], total)]
        if whole < len(ids):
            yield from packer.place((doc_id, whole // ID.itemsize, ids[whole:], total))
    yield from packer.fill_up()


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, window: int = 4096) -> DataFrame:
    """One row per piece of a document: its ids, and the sequence and offset where it lies."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        end = np.array([end_id], ID).tobytes()
        documents = ((i.as_py(), encode([text.as_py()])[0] + end)
                     for batch in batches for i, text in zip(batch["doc_id"], batch["text"]))
        sequence, rows, held = TaskContext.get().partitionId() * TASK_SEQUENCES, [], 0
        for pieces in pack(documents, window):
            offset = 0
            for doc_id, start, ids, total in pieces:
                length = len(ids) // ID.itemsize
                rows.append((doc_id, start, length, ids, total, sequence, offset))
                offset += length
            sequence += 1
            held += offset
            if held > 2_000_000:
                yield as_batch(rows)
                rows, held = [], 0
        if rows:
            yield as_batch(rows)

    return docs.select("doc_id", "text").mapInArrow(run, PIECES)


def as_batch(rows: list[tuple]) -> pa.RecordBatch:
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, pa.binary() if n == "ids" else pa.int64()) for n, c in zip(names, zip(*rows))], names)
