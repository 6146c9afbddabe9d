"""Benchmark passages inside documents, also with small edits.

A test item is cut into passages of about ``passage_chars``. Each may differ from the
document by an error budget, a share of its length. Cut into one piece more than
the budget allows errors, at least one piece must occur unchanged (pigeonhole
principle). All pieces are looked up at once, and Myers' bit-parallel edit distance
confirms the passage around each hit.

Letters and digits are compared in lower case; everything else counts as one
space. Passages under 30 characters must occur unchanged, as whole words. Null and empty
items match nothing. Items are taken in blocks of bounded size, so a test set of any size works.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OTHER = re.compile(r"[\W_]+")
MATCHES = "doc_id long, item_id long, distance int"
SHORT = 30


def normalized(text: str | None) -> str:
    return f" {OTHER.sub(' ', (text or '').lower()).strip()} "


def passages(text: str, passage_chars: int) -> list[str]:
    """Parts of a normalized text of about equal length, cut between words."""
    parts = max(1, round(len(text) / passage_chars))
    cuts = [0, *(text.find(" ", i * len(text) // parts) for i in range(1, parts)), len(text) - 1]
    return [text[a:b + 1] for a, b in zip(cuts, cuts[1:]) if b > a]


def pieces(passage: str, budget: int) -> Iterator[tuple[int, str]]:
    """(offset, piece): ``budget + 1`` pieces that cover the passage."""
    cuts = [i * len(passage) // (budget + 1) for i in range(budget + 2)]
    for a, b in zip(cuts, cuts[1:]):
        yield a, passage[a:b]


def edit_distance_in(pattern: str, text: str, budget: int) -> int | None:
    """The smallest edit distance between ``pattern`` and any part of ``text``, if within ``budget``."""
    m = len(pattern)
    ones, high = (1 << m) - 1, 1 << (m - 1)
    where: dict[str, int] = {}
    for i, c in enumerate(pattern):
        where[c] = where.get(c, 0) | 1 << i
    up, down, distance, best = ones, 0, m, m
    for c in text:
        match = where.get(c, 0)
        diagonal = ((((match & up) + up) ^ up) | match | down) & ones
        plus, minus = (down | ~(diagonal | up)) & ones, up & diagonal
        distance += bool(plus & high) - bool(minus & high)
        best = min(best, distance)
        plus, minus = plus << 1 & ones, minus << 1 & ones
        up, down = (minus | ~(diagonal | plus)) & ones, plus & diagonal
    return best if best <= budget else None


class PassageIndex:
    """Finds the items of one block in texts."""

    def __init__(self, items: list[tuple[int, str]], error_share: float, passage_chars: int):
        import ahocorasick

        self.passages: list[tuple[int, str, int]] = []
        found: dict[str, list[tuple[int, int]]] = {}
        for item_id, text in items:
            text = normalized(text)
            if not text.strip():
                continue
            for passage in passages(text, passage_chars):
                budget = int(error_share * len(passage)) if len(passage) >= SHORT else 0
                for offset, piece in pieces(passage, budget):
                    found.setdefault(piece, []).append((len(self.passages), offset))
                self.passages.append((item_id, passage, budget))
        self.automaton = ahocorasick.Automaton()
        for piece, owners in found.items():
            self.automaton.add_word(piece, (len(piece), owners))
        if found:
            self.automaton.make_automaton()
        self.empty = not found

    def search(self, text: str | None) -> dict[int, int]:
        """Item ids with the smallest distance of any of their passages."""
        found: dict[int, int] = {}
        if self.empty or not text:
            return found
        text = normalized(text)
        seen: dict[int, int] = {}
        for end, (length, owners) in self.automaton.iter(text):
            for number, offset in owners:
                item_id, passage, budget = self.passages[number]
                if found.get(item_id) == 0:
                    continue
                start = max(0, end + 1 - length - offset - budget)
                if seen.get(number) == start:
                    continue
                seen[number] = start
                distance = edit_distance_in(passage, text[start:start + len(passage) + 2 * budget], budget)
                if distance is not None:
                    found[item_id] = min(distance, found.get(item_id, distance))
        return found


def benchmark_matches(docs: DataFrame, items: DataFrame, error_share: float = 0.05, passage_chars: int = 150,
                      block_items: int = 20_000) -> DataFrame:
    """(doc_id, item_id, distance) for every document that holds a passage of an item."""
    items = items.select(F.col("item_id").cast("long"), "text").where(F.length("text") > 0)
    blocks = -(-items.count() // block_items)
    docs = docs.select(F.col("doc_id").cast("long"), "text")

    def block_matches(number: int) -> DataFrame:
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number)
        held = [(r.item_id, r.text) for r in own.collect()]

        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = PassageIndex(held, error_share, passage_chars)
            for batch in batches:
                rows = [(i, item_id, distance) for i, text in zip(batch["doc_id"].to_pylist(), batch["text"])
                        for item_id, distance in index.search(text.as_py()).items()]
                columns = list(zip(*rows)) or [()] * 3
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32()))],
                    ["doc_id", "item_id", "distance"])

        return docs.mapInArrow(run, MATCHES)

    if not blocks:
        return docs.sparkSession.createDataFrame([], MATCHES)
    return reduce(DataFrame.union, map(block_matches, range(blocks)))


def without_benchmark(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no passage of a test item. Documents without an id are kept only if clean, too."""
    found = benchmark_matches(docs, items).select("doc_id").distinct()
    return docs.join(found, docs["doc_id"].eqNullSafe(found["doc_id"]), "left_anti")
