"""Periodic runs in texts: stretches of words that repeat with a fixed period, as broken generators and page furniture leave.

A run is a stretch of consecutive words in which words ``q`` apart are identical, for
its smallest period ``q``, at least ``min_repeats`` periods and ``min_words`` words long,
that no neighbouring word extends. Words are separated by ASCII white space.

Words are appended one by one to a suffix automaton. Its suffix links form a tree;
the path from a state to the root holds all suffixes read so far, and link-cut access
splits it into segments that last occurred at the same earlier place. The access
recolours the path with the new place. A segment that last ended ``q`` words ago and
whose longest string has ``q`` or more words is a square of period ``q``; that string
and the distance together give the run. It is reported where the next word breaks it.

A run of at least ``min_words`` words repeats short groups of words close to each
other. Stretches without such repeats cannot hold one, and a vectorised pass over the
batch leaves them out; memory thus follows the longest repetitive stretch.

Null, empty and white texts have no words and no runs. Repeated rows give equal rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from fractions import Fraction
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

MIN_WORDS = 24
MIN_REPEATS = 3
GROUP = 8  # words compared at once when looking for stretches
WORDS_AT_ONCE = 200_000
FACTOR = np.int64(0x5851F42D4C957F2D)


class Run(NamedTuple):
    start: int
    length: int
    period: int


class LastOccurrences:
    """A suffix automaton whose link tree is kept as a link-cut tree: every preferred path ended last at one place.

    State 0 stands for "none", state 1 for the empty string. Per path a splay tree,
    ordered by depth, has the place of the last occurrence at its root.
    """

    def __init__(self) -> None:
        self.next: list[dict] = [{}, {}]
        self.link, self.length = [0, 0], [0, 0]
        self.up, self.left, self.right, self.place = [0, 0], [0, 0], [0, 0], [-1, -1]
        self.last = 1

    def _state(self, length: int, link: int, edges: dict) -> int:
        self.next.append(edges)
        self.link.append(link)
        self.length.append(length)
        self.up.append(link)
        self.left.append(0)
        self.right.append(0)
        self.place.append(-1)
        return len(self.length) - 1

    def append(self, word: object) -> int:
        """The state of the text with ``word`` at its end."""
        steps, link, length = self.next, self.link, self.length
        own = self._state(length[self.last] + 1, 1, {})
        state = self.last
        while state and word not in steps[state]:
            steps[state][word] = own
            state = link[state]
        if state:
            target = steps[state][word]
            if length[target] != length[state] + 1:
                target = self._split(state, word, target)
            link[own] = self.up[own] = target
        self.last = own
        return own

    def _split(self, state: int, word: object, target: int) -> int:
        """A new state for the shorter strings of ``target``, right above it on its path."""
        link = self.link
        upper = self._state(self.length[state] + 1, link[target], self.next[target].copy())
        link[target] = upper
        while state and self.next[state].get(word) == target:
            self.next[state][word] = upper
            state = link[state]
        self._splay(target)
        above = self.left[target]
        self.left[upper] = above
        if above:
            self.up[above] = upper
        self.left[target], self.up[upper] = upper, target
        return upper

    def _splay(self, x: int) -> None:
        """Make ``x`` the root of its path's tree."""
        up, left, right, place = self.up, self.left, self.right, self.place
        while True:
            y = up[x]
            if left[y] != x and right[y] != x or not y:
                return
            z = up[y]
            deep = z and (left[z] == y or right[z] == y)
            if deep:
                self._rotate(y if (left[z] == y) == (left[y] == x) else x)
                self._rotate(x)
            else:
                place[x] = place[y]
                self._rotate(x)
                return
            root = up[x]
            if not root or left[root] != x and right[root] != x:
                place[x] = place[z]
                return

    def _rotate(self, x: int) -> None:
        up, left, right = self.up, self.left, self.right
        y = up[x]
        z = up[y]
        if left[y] == x:
            inner = left[y] = right[x]
            right[x] = y
        else:
            inner = right[y] = left[x]
            left[x] = y
        if inner:
            up[inner] = y
        up[y], up[x] = x, z
        if z:
            if left[z] == y:
                left[z] = x
            elif right[z] == y:
                right[z] = x

    def access(self, state: int, place: int) -> Iterator[tuple[int, int]]:
        """(length, last place) of each segment of suffixes from ``state`` to the root; then all ended at ``place``."""
        below, x = 0, state
        while x:
            self._splay(x)
            if self.place[x] >= 0:
                yield self.length[x], self.place[x]
            deeper = self.right[x]
            if deeper:
                self.place[deeper] = self.place[x]
            self.right[x] = below
            below, x = x, self.up[x]
        self.place[below] = place


def runs_of(words: Sequence, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> list[Run]:
    """All runs, by start, then period."""
    seen, found, end = LastOccurrences(), [], len(words) - 1
    for i, word in enumerate(words):
        for length, place in seen.access(seen.append(word), i):
            period = i - place
            if (length >= (min_repeats - 1) * period and length + period >= min_words
                    and (i == end or words[i + 1] != words[i + 1 - period])):
                found.append(Run(i - length - period + 1, length + period, period))
    return sorted(found, key=lambda r: (r.start, r.period))


def stretches(codes: np.ndarray, starts: np.ndarray, min_words: int, min_repeats: int) -> np.ndarray:
    """(from, to), in order, of stretches outside which no run can lie, as positions in ``codes``.

    ``codes`` has a number per word of several texts, ``starts`` where each text begins.
    In a run of length n and period q, the groups of words that begin in its last n - q
    words all occurred within q words before. So a run needs a row of repeated groups,
    and begins at most half that row's words before it.
    """
    group = max(1, min(GROUP, min_words - min_words // min_repeats))
    n = len(codes) - group + 1
    if n < 1:
        return np.empty((0, 2), np.int64)
    text = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(codes))))
    key = text[:n].astype(np.int64)
    for i in range(group):
        key = key * FACTOR + codes[i:i + n]
    key[text[:n] != text[group - 1:]] = 0
    order = np.argsort(key, kind="stable")
    again = key[order[1:]] == key[order[:-1]]
    distance = np.full(n, n, np.int64)
    distance[order[1:][again]] = (order[1:] - order[:-1])[again]
    distance[key == 0] = n
    repeated = np.flatnonzero(np.diff(np.concatenate([[0], distance < n, [0]])))
    first, last = repeated[::2], repeated[1::2]
    span = last - first + group - 1  # words that the repeated groups cover
    most = span // (min_repeats - 1)
    nearest = np.minimum.reduceat(distance, first) if len(first) else first
    kept = (nearest <= most) & (span + most >= min_words)
    first, last, most = first[kept], last[kept], most[kept]
    begin = np.maximum(first - most, starts[text[first]])
    return np.stack([begin, last + group - 1], 1)[np.argsort(begin, kind="stable")]


def text_runs(texts: Iterable[str | None], min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS
              ) -> Iterator[tuple[list[bytes], list[Run]]]:
    """Words and runs of each text."""
    held, n = [], 0
    for text in texts:
        held.append((text or "").encode().split())
        n += len(held[-1])
        if n >= WORDS_AT_ONCE:
            yield from _held_runs(held, min_words, min_repeats)
            held, n = [], 0
    yield from _held_runs(held, min_words, min_repeats)


def _held_runs(texts: list[list[bytes]], min_words: int, min_repeats: int) -> Iterator[tuple[list[bytes], list[Run]]]:
    sizes = np.array([len(words) for words in texts], np.int64)
    ends = np.cumsum(sizes)
    codes = np.fromiter((hash(word) for words in texts for word in words), np.int64, int(sizes.sum()))
    parts: dict[int, list[list[int]]] = {}
    for begin, end in stretches(codes, ends - sizes, min_words, min_repeats).tolist():
        i = int(np.searchsorted(ends, begin, "right"))
        shift, own = int(ends[i] - sizes[i]), parts.setdefault(i, [])
        if own and begin - shift <= own[-1][1]:
            own[-1][1] = max(own[-1][1], end - shift)
        else:
            own.append([begin - shift, end - shift])
    for i, words in enumerate(texts):
        yield words, [Run(begin + r.start, r.length, r.period) for begin, end in parts.get(i, ())
                      for r in runs_of(words[begin:end], min_words, min_repeats)]


def collapsed(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """The words left when each run keeps only its first period."""
    if not runs:
        return words
    kept = np.ones(len(words), bool)
    for run in runs:
        kept[run.start + run.period:run.start + run.length] = False
    return [words[i] for i in np.flatnonzero(kept)]


def with_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> DataFrame:
    """All runs of each text by ``doc_id``, the one with the most repetitions, and the text without them.

    ``strongest`` is the first run with the greatest length by period, null without runs.
    ``collapsed`` has the words left, joined by one space.
    """
    of = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def as_batch(ids: pa.Array, rows: list[tuple[list[Run], bytes]]) -> pa.RecordBatch:
        found, texts = zip(*rows)
        strongest = [max(runs, key=lambda r: (Fraction(r.length, r.period), -r.start, -r.period), default=None) for runs in found]
        return pa.RecordBatch.from_arrays(
            [ids, pa.array([[r._asdict() for r in runs] for runs in found], pa.list_(of)),
             pa.array([r and r._asdict() for r in strongest], of), pa.array(texts, pa.binary()).cast(pa.string())],
            ["doc_id", "runs", "strongest", "collapsed"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, rows, size = 0, [], 0
            for words, found in text_runs((text.as_py() for text in batch["text"]), min_words, min_repeats):
                rows.append((found, b" ".join(collapsed(words, found))))
                size += len(rows[-1][1])
                if size > 1 << 24 or at + len(rows) == len(batch):
                    yield as_batch(batch["doc_id"].slice(at, len(rows)), rows)
                    at, rows, size = at + len(rows), [], 0

    kind, one = docs.schema["doc_id"].dataType.simpleString(), "struct<start:long,length:long,period:long>"
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, runs array<{one}>, strongest {one}, collapsed string")
