"""Personal data in texts: fixed formats, and identifiers found by the words before them.

The fixed formats (e-mail and IP addresses, card and phone numbers) are found
everywhere. They and strings in the shape of keys are the seed entities. The one
or two words before a seed are its patterns. Spark scores the graph of patterns
and instances in rounds: a pattern is worth the mean worth of everything that
follows it in the corpus, and an instance that is no seed is worth the best
pattern that it follows elsewhere. No pattern can raise its own worth. Instances found this
way bring in the patterns before them. Whatever stands after a trusted pattern and looks
like an identifier is reported as a ``key``, even if no format covers it.

Offsets count code points. A null text has no spans. Repeated rows count as often as
they occur; an identifier counts once, however often it is repeated.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.session import new_work_dir

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "key")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only begin where a run of digits does: one that fails there fails at its later digits too.
IP = re.compile(r"(?<![0-9])([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
KEY = re.compile(r"(?<![0-9A-Fa-f])[0-9A-Fa-f]{32,}(?![0-9A-Fa-f])")
# A word with a digit that has not only digits around its punctuation, or is long: what identifiers look like.
CANDIDATE = re.compile(r"(?<!\S)[^\s0-9]*[0-9]\S*")
EDGES = "\"'`.,;:()[]{}<>!?#$%&*|="
CONTEXT_CHARS = 80
BITS = 1 << 26
HELD = 50_000  # entries that a task counts before it passes them on

Span = tuple[int, int, str]


def luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def fixed_formats(text: str) -> list[Span]:
    """Spans of the fixed formats: per kind from the left, without overlaps; a match that fails its test is dropped."""
    spans, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        found = DOMAIN.match(text, at) if start < at else None
        if found:
            end = found.end()
            spans.append((start, end, "email"))
        at = text.find("@", max(at + 1, end))
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part[-3:]) <= 255 for part in m.groups()):
            spans.append((*m.span(), "ip"))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and luhn(digits):
            spans.append((*m.span(), "card"))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
                spans.append((*m.span(), "phone"))
    return spans


def key_shapes(text: str) -> list[Span]:
    return [(*m.span(), "key") for m in KEY.finditer(text) if not m[0].isdigit() and not m[0].isalpha()]


def candidates(text: str) -> Iterator[tuple[int, int, str, list[str]]]:
    """Identifier-like words as (start, end, value, patterns before them)."""
    for m in CANDIDATE.finditer(text):
        word = m[0]
        value = word.strip(EDGES)
        if len(value) < 5:
            continue
        start = m.start() + word.index(value)
        cut = max(0, m.start() - CONTEXT_CHARS)
        before = text[cut:m.start()].lower().split()
        if cut and before and not text[cut - 1].isspace() and not text[cut].isspace():
            before = before[1:]  # only the end of a long word
        before = before[-2:]
        if before:
            yield start, start + len(value), value, [before[-1], " ".join(before)][:len(before)]


class Cover:
    """Tells whether a stretch overlaps any of the given spans."""

    def __init__(self, spans: list[Span]):
        spans = sorted(spans)
        self.starts = [start for start, _, _ in spans]
        self.furthest = list(accumulate((end for _, end, _ in spans), max))

    def __contains__(self, stretch: tuple[int, int]) -> bool:
        before = bisect_left(self.starts, stretch[1])
        return before > 0 and self.furthest[before - 1] > stretch[0]


def text_column(batches: Iterable[pa.RecordBatch]) -> Iterator[str]:
    for batch in batches:
        for text in batch["text"]:
            yield text.as_py() or ""


def pattern_instances(docs: DataFrame) -> DataFrame:
    """(pattern, instance, seed, n): what stands after which words, how often, and whether it is a seed."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        counts: Counter = Counter()

        def flush() -> pa.RecordBatch:
            keys = list(zip(*counts))
            return pa.RecordBatch.from_pydict({
                "pattern": keys[0], "instance": pa.array(keys[1], pa.int64()), "seed": keys[2],
                "n": pa.array(counts.values(), pa.int64())})

        for text in text_column(batches):
            seeds = None
            for start, end, value, patterns in candidates(text):
                if seeds is None:
                    seeds = Cover(fixed_formats(text) + key_shapes(text))
                instance = xxhash.xxh64_intdigest(value.lower()) - (1 << 63)
                seed = (start, end) in seeds
                counts.update((pattern, instance, seed) for pattern in patterns)
                if len(counts) > HELD:
                    yield flush()
                    counts.clear()
        if counts:
            yield flush()

    found = docs.select("text").mapInArrow(run, "pattern string, instance long, seed boolean, n long")
    return found.groupBy("pattern", "instance").agg(F.max("seed").alias("seed"), F.sum("n").alias("n"))


def pattern_bits(patterns: DataFrame) -> np.ndarray:
    """A bitmap of fixed size with a bit set for each pattern's CRC-32, in words of 64 bits."""
    slots = patterns.select((F.crc32(F.col("pattern").cast("binary")) % BITS).alias("slot"))
    words = slots.groupBy(F.expr("slot div 64").alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(slot % 64 as int)))").alias("bits"))
    found, bits = words.toArrow(), np.zeros(BITS // 64, np.int64)
    bits[found["word"].to_numpy()] = found["bits"].to_numpy()
    return bits.view(np.uint8)


def pattern_totals(docs: DataFrame, patterns: DataFrame) -> DataFrame:
    """How often each of the given patterns occurs in the corpus, whatever follows it.

    The last word of every pattern must be a pattern too. A bitmap keeps nearly all
    other words out of the count, and a join the rest.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pattern_bits(patterns))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, counts, known = memoryview(shared.value), Counter(), {}

        def listed(pattern: str) -> bool:
            slot = crc32(pattern.encode()) % BITS
            return bool(bits[slot >> 3] >> (slot & 7) & 1)

        def flush() -> pa.RecordBatch:
            own = {p: n for p, n in counts.items() if listed(p)}
            return pa.RecordBatch.from_arrays([pa.array(own, pa.string()), pa.array(own.values(), pa.int64())], ["pattern", "total"])

        for text in text_column(batches):
            words = text.lower().split()
            for i, word in enumerate(words):
                use = known.get(word)
                if use is None:
                    use = known[word] = listed(word)
                if use:
                    counts[word] += 1
                    if i:
                        counts[f"{words[i - 1]} {word}"] += 1
                        if len(counts) > HELD:
                            yield flush()
                            counts.clear()
                if len(known) > HELD:
                    known.clear()
        yield flush()

    found = docs.select("text").mapInArrow(run, "pattern string, total long").groupBy("pattern").agg(F.sum("total").alias("total"))
    return found.join(patterns.select("pattern"), "pattern", "left_semi")


def trusted_patterns(docs: DataFrame, confidence: float = 0.7, min_instances: int = 3, rounds: int = 3) -> set[str]:
    """Patterns after which at least ``confidence`` of everything is an identifier.

    A pattern is scored from the round on in which ``min_instances`` different
    identifiers are known to follow it: seeds, or instances that an earlier round
    found worth ``confidence``. Only the trusted patterns leave the cluster.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "patterns")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    edges = stored(pattern_instances(docs), "instances")
    # No other pattern can ever have enough identifiers after it.
    patterns = stored(edges.groupBy("pattern").agg(F.count("*").alias("instances"))
                      .where(F.col("instances") >= min_instances).select("pattern"), "known")
    if edges.where("seed").isEmpty() or patterns.isEmpty():
        return set()
    family = F.substring_index("pattern", " ", -1).alias("family")
    edges = stored(edges.join(stored(pattern_totals(docs, patterns), "totals"), "pattern").select("*", family), "edges")
    worth = edges.withColumn("worth", F.col("seed").cast("double"))
    for i in range(rounds):
        scored = stored(worth.where("worth > 0").groupBy("pattern")
                        .agg((F.sum(F.col("n") * F.col("worth")) / F.first("total")).alias("score"),
                             F.count_if(F.col("worth") >= confidence).alias("identifiers"))
                        .where(F.col("identifiers") >= min_instances), f"scores-{i}")
        if i == rounds - 1:
            break
        # What an instance is worth to a pattern comes from patterns with another last word.
        lent = edges.where("not seed").join(scored, "pattern").select("instance", "family", "score")
        best = stored(lent.groupBy("instance").agg(F.max(F.struct("score", "family")).alias("best")), f"best-{i}")
        next_best = lent.join(best, "instance").where("family != best.family").groupBy("instance").agg(F.max("score").alias("next"))
        worth = edges.join(best.join(next_best, "instance", "left"), "instance", "left").withColumn(
            "worth", F.when(F.col("seed"), 1.0).when(F.col("best.family") != F.col("family"), F.col("best.score"))
            .otherwise(F.coalesce("next", F.lit(0.0))))
    return {r.pattern for r in scored.where(F.col("score") >= confidence).select("pattern").collect()}


def find_spans(text: str, trusted: set[str]) -> list[Span]:
    """All spans by start, then kind."""
    taken = fixed_formats(text)
    base = Cover(taken)
    taken += [span for span in key_shapes(text) if span[:2] not in base]
    if trusted:
        known = Cover(taken)
        taken += [(start, end, "key") for start, end, _, patterns in candidates(text)
                  if not trusted.isdisjoint(patterns) and (start, end) not in known]
    return sorted(taken, key=lambda s: (s[0], KINDS.index(s[2])))


def personal_data(docs: DataFrame, trusted: set[str] | None = None) -> DataFrame:
    """``docs`` with a column ``spans``: array of (kind, start, end). Learns the trusted patterns unless given."""
    trusted = trusted_patterns(docs) if trusted is None else trusted
    span_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    kept = [c for c in docs.columns if c != "spans"]
    schema = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[{"kind": k, "start": s, "end": e} for s, e, k in find_spans(text.as_py() or "", trusted)]
                     for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(spans, span_type)], [*kept, "spans"])

    return docs.select(*kept).mapInArrow(run, f"{schema}, spans array<struct<kind:string,start:long,end:long>>")


def masked(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of personal data in ``text`` replaced by its kind in capitals, as ``<EMAIL>``."""
    trusted = trusted_patterns(docs)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    at = docs.columns.index("text")

    def mask(text: str | None) -> str | None:
        if not text:
            return text
        out, end = [], 0
        for s, e, kind in find_spans(text, trusted):
            if s >= end:
                out += [text[end:s], f"<{kind.upper()}>"]
            end = max(end, e)
        return "".join(out) + text[end:]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.set_column(at, "text", pa.array([mask(t.as_py()) for t in batch["text"]], pa.string()))

    return docs.mapInArrow(run, schema)
