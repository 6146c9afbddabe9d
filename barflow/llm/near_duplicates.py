"""Near-duplicate documents: MinHash banding, verification on full sets, connected components.

A document's set holds the hashes of its distinct word shingles. Documents with
equal sets form one class, and only one set per class is compared. Each set gets
200 universal hash minima in 40 bands of 5: sets that are 80 % alike miss each other
in all bands with probability 1e-7.

Sets that share a band fall into a bucket. Comparing all pairs of a bucket would
explode where thousands are alike, so the search runs in two passes:

1. Each set is compared with the smallest document of its buckets that looks most
   like it. Groups of copies connect here, at a cost linear in their size.
2. Where a bucket still holds several components, sets of different components are
   compared in blocks of bounded size. Members of the bucket's largest component
   meet only those outside it. Only the links found leave a block.

Pairs whose minima look alike are always confirmed on the full sets. Links are
thus exact, and none between different components is skipped.

A text without words, or null, has an empty set and is linked with nothing. A text
with fewer words than a shingle has one shingle: all its words. Rows that share a
``doc_id`` are treated as one document if their texts are equal.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.llm.components import connected_components
from barflow.session import new_work_dir

BANDS, ROWS = 40, 5
MINIMA = BANDS * ROWS
# Estimates from 200 minima are within 0.13 of the truth but for one pair in 100,000.
MARGIN = 0.12
BLOCK = 512
BROADCAST_IDS = 2_000_000
PRINTS = "doc_id long, n_shingles long, set_id binary, bands array<long>, minima binary"

_rng = np.random.default_rng(20240229)
MULTIPLY = _rng.integers(1, 1 << 63, MINIMA, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
ADD = _rng.integers(0, 1 << 63, MINIMA, dtype=np.uint64)
BAND_MIX = _rng.integers(1, 1 << 63, (BANDS, ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
PLACES = _rng.integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None, n_words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's shingles of lower-cased words."""
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
    width = min(n_words, len(words))
    n = len(words) - width + 1
    total = np.full(n, width, np.uint64)
    for i in range(width):
        total += hashes[i:i + n] * PLACES[i]
    return np.unique(mix(total))


def minima_of(shingles: np.ndarray) -> np.ndarray:
    least = np.full(MINIMA, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 1024):
        np.minimum(least, (shingles[at:at + 1024, None] * MULTIPLY + ADD).min(0), out=least)
    return least


def fingerprints(docs: DataFrame, n_words: int) -> DataFrame:
    """Set size, set identity, band values and the minima's top bytes for each document."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh3_128_digest

        for batch in batches:
            sizes, sets, bands, minima = [], [], [], []
            for text in batch["text"]:
                own = shingle_set(text.as_py(), n_words)
                sizes.append(len(own))
                if not len(own):
                    sets.append(None), bands.append(None), minima.append(None)
                    continue
                least = mix(minima_of(own))
                sets.append(xxh3_128_digest(own.tobytes()))
                bands.append(mix((least.reshape(BANDS, ROWS) * BAND_MIX).sum(1, dtype=np.uint64)
                                 + np.arange(BANDS, dtype=np.uint64)).view(np.int64))
                minima.append((least >> np.uint64(56)).astype(np.uint8).tobytes())
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"].cast(pa.int64()), "n_shingles": pa.array(sizes, pa.int64()),
                "set_id": pa.array(sets, pa.binary()), "bands": pa.array(bands, pa.list_(pa.int64())),
                "minima": pa.array(minima, pa.binary())})

    return docs.select("doc_id", "text").mapInArrow(run, PRINTS)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated similarity from equal minima; equal top bytes of different ones are discounted."""
    return ((a == b).mean(-1) - 1 / 256) / (1 - 1 / 256)


def looks_alike(pairs: DataFrame, threshold: float) -> DataFrame:
    """Add ``alike``, the estimate, to pairs with both sides' minima; drop those below the threshold's margin."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [np.frombuffer(b"".join(batch[c].to_pylist()), np.uint8).reshape(-1, MINIMA) for c in ("a_minima", "b_minima")]
            alike = likeness(*sides)
            found = pa.RecordBatch.from_arrays([batch["a"], batch["b"], pa.array(alike)], ["a", "b", "alike"])
            yield found.filter(pa.array(alike >= threshold - MARGIN))

    return pairs.select("a", "b", "a_minima", "b_minima").mapInArrow(run, "a long, b long, alike double")


def confirmed(pairs: DataFrame, docs: DataFrame, n_words: int, threshold: float) -> DataFrame:
    """The pairs (a, b) whose full sets are alike enough."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    texts = docs.select("doc_id", "text").join(ids, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    a, b = (texts.select(F.col("doc_id").alias(s), F.col("text").alias(f"{s}_text")) for s in "ab")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, left = None, None
        for batch in batches:
            keep = []
            for i, x, y in zip(batch["a"].to_pylist(), batch["a_text"], batch["b_text"]):
                if left is None or i != last:
                    last, left = i, shingle_set(x.as_py(), n_words)
                right = shingle_set(y.as_py(), n_words)
                common = len(np.intersect1d(left, right, assume_unique=True))
                keep.append(common >= threshold * (len(left) + len(right) - common) - 1e-9)
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return pairs.select("a", "b").join(a, "a").join(b, "b").mapInArrow(run, "a long, b long")


GROUP = ["bucket", "low", "high"]
MEMBER = "bucket long, low int, high int, band int, doc_id long, component long, n_shingles long, minima binary, bands array<long>"


def blocks_of_two(members: DataFrame) -> DataFrame:
    """Cut each bucket into blocks of about ``BLOCK`` members and let the blocks that may hold a new link meet in groups.

    The bucket's largest component, ``top``, has blocks of its own. They meet the blocks
    of the other members, never each other, so that its members are not repeated for their own sake.
    """
    whole, inside = F.col("size") <= BLOCK, F.col("component") == F.col("top.component")
    n_top = F.when(whole, 0).otherwise(F.ceil(F.col("top.n") / BLOCK)).cast("int")
    n_rest = F.when(whole, 1).otherwise(F.ceil((F.col("size") - F.col("top.n")) / BLOCK)).cast("int")
    in_top, place = inside & ~whole, F.xxhash64("doc_id")
    own = F.when(in_top, F.pmod(place, n_top)).otherwise(n_top + F.pmod(place, n_rest)).cast("int")
    first = F.when(in_top, n_top).otherwise(0)
    return (members.withColumn("own", own).withColumn("other", F.explode(F.sequence(first, n_top + n_rest - 1)))
            .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")))


def groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Consecutive rows of one group each, also where a group spans batches."""
    held: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        keys = np.stack([held[c].to_numpy() for c in GROUP])
        cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1).tolist()]
        yield from (held.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a + 1)
        held = held.slice(cuts[-1])
    if held is not None and len(held) > 1:
        yield held


class Members:
    """The sets of one group."""

    def __init__(self, group: pa.Table, threshold: float):
        self.part, self.size = group["component"].to_numpy().copy(), group["n_shingles"].to_numpy()
        self.minima = np.frombuffer(b"".join(group["minima"].to_pylist()), np.uint8).reshape(-1, MINIMA)
        self.bands = pc.list_flatten(group["bands"]).to_numpy().reshape(-1, BANDS)
        self.band, self.threshold = group["band"][0].as_py(), threshold

    def partners(self, i: int) -> np.ndarray:
        """Later members of other components that look like ``i``. A pair counts only in the first bucket it shares."""
        size, part = self.size[i + 1:], self.part[i + 1:]
        near = np.minimum(size, self.size[i]) >= (self.threshold - 1e-9) * np.maximum(size, self.size[i])
        j = i + 1 + np.flatnonzero(near & (part != self.part[i]))
        if len(j):
            j = j[likeness(self.minima[j], self.minima[i]) >= self.threshold - MARGIN]
            # Whole band values decide, as they do for buckets: top bytes can agree where no bucket is shared.
            j = j[(self.bands[j] == self.bands[i]).argmax(1) == self.band]
        return j


def with_partner(members: DataFrame, threshold: float) -> DataFrame:
    """The members of each group that look like a member of another component."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches):
            own, found = Members(group, threshold), set()
            for i in range(len(group) - 1):
                j = own.partners(i)
                if len(j):
                    found.update(j.tolist(), [i])
            if found:
                yield from group.take(sorted(found)).to_batches()

    placed = blocks_of_two(members).repartition(*GROUP).sortWithinPartitions(*GROUP)
    return placed.select(*(c.split()[0] for c in MEMBER.split(", "))).mapInArrow(run, MEMBER)


def links_across(members: DataFrame, docs: DataFrame, n_words: int, threshold: float) -> DataFrame:
    """Pairs (a, b) of the members' components that are alike on full sets. Links already implied are left out."""
    ids = members.select("doc_id").distinct()
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)

    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_set(t.as_py(), n_words).tobytes() for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.binary())], ["doc_id", "shingles"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches):
            own, doc, links = Members(group, threshold), group["doc_id"].to_numpy(), []
            shingles = [np.frombuffer(s.as_py(), np.uint64) for s in group["shingles"]]
            for i in range(len(group) - 1):
                j = own.partners(i)
                if not len(j):
                    continue
                others = np.concatenate([shingles[k] for k in j])
                place = np.minimum(np.searchsorted(shingles[i], others), len(shingles[i]) - 1)
                starts = np.concatenate([[0], np.cumsum(own.size[j])[:-1]])
                common = np.add.reduceat((shingles[i][place] == others).astype(np.int64), starts)
                for k in j[common >= threshold * (own.size[i] + own.size[j] - common) - 1e-9]:
                    if own.part[k] != own.part[i]:
                        links.append((doc[i], doc[k]))
                        own.part[own.part == own.part[k]] = own.part[i]
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(side, pa.int64()) for side in zip(*links)], ["a", "b"])

    texts = docs.select(F.col("doc_id").cast("long"), "text").join(ids, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    known = members.join(texts.mapInArrow(sets, "doc_id long, shingles binary"), "doc_id")
    placed = known.repartition(*GROUP).sortWithinPartitions(*GROUP)
    return placed.select(*(c.split()[0] for c in MEMBER.split(", ")), "shingles").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, n_words: int = 5, threshold: float = 0.8) -> DataFrame:
    """(doc_id, n_shingles, component_id): documents linked directly or through others share the smallest doc_id."""
    spark = docs.sparkSession
    folder = new_work_dir(spark, "near-duplicates")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    prints = stored(fingerprints(docs, n_words), "prints")
    # Equal sets have equal minima: those are read from the class's smallest document alone.
    first = prints.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    classes = stored(prints.join(first, ["set_id", "doc_id"]).dropDuplicates(["set_id"]), "classes")
    banded = classes.select("doc_id", F.posexplode("bands").alias("band", "bucket"))
    buckets = stored(banded.groupBy("bucket").agg(F.min("doc_id").alias("pivot"), F.count("*").alias("size"))
                     .where("size > 1"), "buckets")
    sides = classes.select("doc_id", "n_shingles", "minima")
    a, b = (sides.select(F.col("doc_id").alias(s), F.col("n_shingles").alias(f"{s}_n"), F.col("minima").alias(f"{s}_minima"))
            for s in "ab")
    members = stored(banded.join(buckets, "bucket"), "members")
    stars = members.where("doc_id != pivot").select(F.col("pivot").alias("a"), F.col("doc_id").alias("b")).distinct()
    near_size = F.least("a_n", "b_n") >= (threshold - 1e-9) * F.greatest("a_n", "b_n")
    likely = looks_alike(stars.join(a, "a").join(b, "b").where(near_size), threshold)
    best = stored(likely.groupBy("b").agg(F.max_by("a", F.struct("alike", -F.col("a"))).alias("a")), "stars")
    links = stored(confirmed(best, docs, n_words, threshold), "links")
    parts = connected_components(links, "a", "b")

    whole = members.join(parts.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    whole = whole.withColumn("component", F.coalesce("component", "doc_id"))
    parted = whole.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    split = parted.groupBy("bucket").agg(F.max(F.struct("n", "component")).alias("top"), F.count("*").alias("parts")).where("parts > 1")
    open_members = whole.join(split.select("bucket", "top"), "bucket").join(
        classes.select("doc_id", "n_shingles", "minima", "bands"), "doc_id")
    open_members = stored(with_partner(open_members, threshold), "open")
    if not open_members.isEmpty():
        more = stored(links_across(open_members, docs, n_words, threshold), "more")
        parts = connected_components(links.union(more), "a", "b")
    found = (classes.select("set_id", "doc_id").join(parts.withColumnRenamed("node", "doc_id"), "doc_id", "left")
             .select("set_id", F.coalesce("component", "doc_id").alias("component_id")))
    return (prints.select("doc_id", "n_shingles", "set_id").join(found, "set_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def one_per_group(docs: DataFrame, n_words: int = 5, threshold: float = 0.8) -> DataFrame:
    """The documents whose id is the smallest of their group. Rows repeating a kept id stay only once."""
    kept = near_duplicates(docs, n_words, threshold).where("doc_id = component_id").select("doc_id").distinct()
    without_id = docs.where(F.col("doc_id").isNull())
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).union(without_id)
