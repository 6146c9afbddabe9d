"""Log probabilities of texts under a word bigram model with Katz backoff, learned from the corpus itself.

Counts are discounted by Good and Turing's estimate. What that frees is given to
words not seen after a context, in proportion to their own probability, so each
context's probabilities sum to one exactly. All words never seen in training
count as one further word. Every text ends with an end token.

The counts of a large corpus fit in no single task, and its tokens are too many to
be joined one by one. So documents are read into blocks of some million tokens.
A block sends each distinct n-gram once, with its count, to the bucket that adds up
that n-gram for all blocks (:func:`totals`). The answers are stored in a table
partitioned by block, where the block finds them. A frequent word costs a bucket no
more than one entry per block.

Words are compared by 64-bit hashes. A null text has only its end token.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.llm.near_duplicates import mix
from barflow.session import new_work_dir

BLOCK_TOKENS = 2_000_000
BUCKET_ENTRIES = 2_000_000
DISCOUNTED = 5  # counts up to this one are discounted
START = np.uint64(0x9E3779B97F4A7C15)
PLACE = np.uint64(0xD6E8FEB86659FD93)
END_WORD = b"\n"  # no word holds a line break
DOC = np.dtype([("doc_id", "<i8"), ("n_tokens", "<i8"), ("learned", "?")])
BLOCKS = "block long, n_words long, n_tokens long, docs binary, words binary, tokens binary"


def packed(values: np.ndarray) -> bytes:
    """Compressed bytes of an array, stored byte plane by byte plane."""
    import zstandard

    return zstandard.ZstdCompressor(level=1).compress(values.view(np.uint8).reshape(len(values), -1).T.tobytes())


def unpacked(data: bytes, dtype) -> np.ndarray:
    import zstandard

    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(dtype).itemsize, -1).T).view(dtype)[:, 0]


def packed_keys(keys: np.ndarray) -> bytes:
    return packed(np.diff(keys, prepend=np.uint64(0)))


def unpacked_keys(data: bytes) -> np.ndarray:
    return np.cumsum(unpacked(data, np.uint64), dtype=np.uint64)


def text_blocks(docs: DataFrame) -> DataFrame:
    """Documents (doc_id, text, learned) as blocks: distinct word hashes, and each token's place among them."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh64_intdigest

        rows, parts, held = [], [], 0
        number = TaskContext.get().partitionId() << 24

        def block() -> pa.RecordBatch:
            words, tokens = np.unique(np.concatenate(parts), return_inverse=True)
            return pa.RecordBatch.from_pydict({
                "block": [number], "n_words": [len(words)], "n_tokens": [held], "docs": [np.array(rows, DOC).tobytes()],
                "words": [packed_keys(words)], "tokens": [packed(tokens.astype(np.uint32))]})

        for batch in batches:
            for doc_id, text, learned in zip(batch["doc_id"].to_pylist(), batch["text"], batch["learned"].to_pylist()):
                words = (text.as_py() or "").encode().lower().split()
                words.append(END_WORD)
                parts.append(np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words)))
                rows.append((doc_id, len(words), bool(learned)))
                held += len(words)
                if held >= BLOCK_TOKENS:
                    yield block()
                    rows, parts, held, number = [], [], 0, number + 1
        if rows:
            yield block()

    return docs.select("doc_id", "text", "learned").mapInArrow(run, BLOCKS)


class Block:
    """A block's tokens, and what the stored answers say about its n-grams."""

    def __init__(self, row: dict):
        self.number = row["block"]
        self.docs = np.frombuffer(row["docs"], DOC)
        self.words = unpacked_keys(row["words"])
        self.tokens = unpacked(row["tokens"], np.uint32)
        self.learned = np.repeat(self.docs["learned"], self.docs["n_tokens"])
        self.starts = np.concatenate([[0], np.cumsum(self.docs["n_tokens"])[:-1]])

    def word_counts(self) -> tuple[np.ndarray, list[np.ndarray]]:
        return self.words, [np.bincount(self.tokens[self.learned], minlength=len(self.words))]

    def find_pairs(self) -> None:
        """Distinct pairs of a context and a word; the context of a first word is the text's start."""
        contexts = np.append(self.words, START)
        before = np.roll(self.tokens, 1).astype(np.int64)
        before[self.starts] = len(self.words)
        keys = mix(contexts[before] * PLACE + self.words[self.tokens])
        self.pairs, first, self.pair_of = np.unique(keys, return_index=True, return_inverse=True)
        self.context, self.word = before[first], self.tokens[first]
        # Contexts in the order of their hashes.
        self.context_order = np.argsort(contexts)
        self.context_keys = contexts[self.context_order]

    def pair_counts(self) -> tuple[np.ndarray, list[np.ndarray]]:
        self.find_pairs()
        return self.pairs, [np.bincount(self.pair_of[self.learned], minlength=len(self.pairs))]


def answers(folder: str, block: int, dtypes: list) -> list[np.ndarray]:
    """The stored totals of a block, in the order of its keys."""
    import pyarrow.parquet as pq
    from pyarrow import fs

    store, path = fs.FileSystem.from_uri(f"{folder}/of_block={block}")
    rows = sorted(pq.read_table(path, filesystem=store, columns=["bucket", "totals"], partitioning=None).to_pylist(),
                  key=lambda r: r["bucket"])
    return [np.concatenate([unpacked(r["totals"][i], d) for r in rows]) for i, d in enumerate(dtypes)]


def totals(blocks: DataFrame, entries: Callable[[Block], tuple[np.ndarray, list[np.ndarray]]],
           finish: Callable[..., list[np.ndarray]], n_entries: int, folder: str, name: str) -> list[int]:
    """Add up ``entries`` (sorted distinct keys, arrays of values) over all blocks and store the answers for each block.

    ``finish`` turns the sums and a mark for each key's first block with a value into
    the arrays that are sent back. Returns how many keys have sum 1, 2, ...
    ``DISCOUNTED + 1``, then how many have any, and the sum of all.
    """
    n_buckets = max(1, -(-n_entries // BUCKET_ENTRIES))
    edges = [(i << 64) // n_buckets for i in range(1, n_buckets)]

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = Block(row)
                keys, values = entries(block)
                cuts = [0, *np.searchsorted(keys, np.array(edges, np.uint64)).tolist(), len(keys)]
                for bucket, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    if b > a:
                        yield pa.RecordBatch.from_pydict({
                            "bucket": pa.array([bucket], pa.int32()), "of_block": [block.number], "keys": [packed_keys(keys[a:b])],
                            "values": [[packed(np.ascontiguousarray(v[a:b], np.float64)) for v in values]]})

    def add_up(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        keys = [unpacked_keys(r["keys"]) for r in rows]
        cuts = np.cumsum([len(k) for k in keys])[:-1]
        distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
        del keys
        values = [np.concatenate([unpacked(r["values"][i], np.float64) for r in rows]) for i in range(len(rows[0]["values"]))]
        sums = [np.bincount(place, v, len(distinct)) for v in values]
        with_value = np.flatnonzero(values[0])[::-1]
        owner = np.full(len(distinct), -1)
        owner[place[with_value]] = with_value
        owned = np.zeros(len(place), bool)
        owned[owner[owner >= 0]] = True
        sent = [np.split(a, cuts) for a in finish(owned, *(s[place] for s in sums))]
        classes = [int((sums[0] == r).sum()) for r in range(1, DISCOUNTED + 2)] + [int((sums[0] > 0).sum()), int(sums[0].sum())]
        return pa.table({
            "of_block": [r["of_block"] for r in rows], "bucket": pa.array([r["bucket"] for r in rows], pa.int32()),
            "totals": [[packed(a[i]) for a in sent] for i in range(len(rows))],
            "classes": [classes] + [[0] * len(classes)] * (len(rows) - 1)})

    dealt = blocks.mapInArrow(deal, "bucket int, of_block long, keys binary, values array<binary>")
    found = dealt.groupBy("bucket").applyInArrow(add_up, "of_block long, bucket int, totals array<binary>, classes array<long>")
    found.repartition("of_block").write.partitionBy("of_block").parquet(f"{folder}/{name}")
    stored = blocks.sparkSession.read.schema(found.schema).parquet(f"{folder}/{name}")
    return [n or 0 for n in stored.agg(*(F.sum(F.col("classes")[i]) for i in range(DISCOUNTED + 3))).first()]


def discounts(classes: list[int]) -> np.ndarray:
    """Katz's factor for counts 0 to ``DISCOUNTED + 1`` from the numbers of n-grams seen once, twice, ...

    Where the data are too few for Good and Turing's estimate to lie between 0 and 1, half a count is taken off.
    """
    n = np.array([0, *classes[:DISCOUNTED + 1]], float)
    r = np.arange(1, DISCOUNTED + 1)
    with np.errstate(all="ignore"):
        rest = (DISCOUNTED + 1) * n[DISCOUNTED + 1] / n[1]
        d = ((r + 1) * n[2:] / (r * n[1:-1]) - rest) / (1 - rest)
    d = np.where((d > 0) & (d < 1), d, 1 - 0.5 / r)
    return np.concatenate([[0], d, [1]])


def discounted(counts: np.ndarray, factors: np.ndarray) -> np.ndarray:
    return counts * factors[np.minimum(counts, DISCOUNTED + 1).astype(int)]


def text_likelihoods(docs: DataFrame) -> DataFrame:
    """Score documents (doc_id, text, learned) by a model learned from those marked ``learned``.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score (an add-one
    unigram model) and score, both as log10 probabilities of the whole text.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "bigrams")
    text_blocks(docs).write.parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")
    n_words, n_tokens = (n or 0 for n in blocks.agg(F.sum("n_words"), F.sum("n_tokens")).first())

    *classes, n_types, n_train = totals(blocks, Block.word_counts, lambda owned, n: [n.astype(np.uint32)], n_words, folder, "words")
    word_factors = discounts(classes)
    # What discounting frees goes to the one unknown word: at least one count.
    free = max(1.0, sum((1 - word_factors[r]) * r * classes[r - 1] for r in range(1, DISCOUNTED + 1)))
    mass = n_train - sum((1 - word_factors[r]) * r * classes[r - 1] for r in range(1, DISCOUNTED + 1)) + free

    def word_probabilities(counts: np.ndarray) -> np.ndarray:
        return np.where(counts > 0, discounted(counts, word_factors), free) / mass

    *pair_classes, _, _ = totals(blocks, Block.pair_counts, lambda owned, n: [n.astype(np.uint32), owned.astype(np.uint8)],
                                 n_tokens, folder, "pairs")
    pair_factors = discounts(pair_classes)

    def context_sums(block: Block) -> tuple[np.ndarray, list[np.ndarray]]:
        """Per context: its count, its discounted count and the probability of the words seen after it."""
        block.find_pairs()
        counts, owned = answers(f"{folder}/pairs", block.number, [np.uint32, np.uint8])
        seen = word_probabilities(answers(f"{folder}/words", block.number, [np.uint32])[0])
        own = owned.astype(bool)
        sums = [np.bincount(block.context[own], v[own], len(block.words) + 1)[block.context_order]
                for v in (counts, discounted(counts, pair_factors), seen[block.word])]
        return block.context_keys, sums

    def backoff(owned: np.ndarray, count: np.ndarray, kept: np.ndarray, seen: np.ndarray) -> list[np.ndarray]:
        """Each context's divisor and backoff weight; at least half a count is left for unseen words."""
        divisor = np.maximum(count, kept + 0.5)
        weight = np.where(count > 0, (1 - kept / divisor) / np.maximum(1 - seen, 1e-12), 1)
        return [divisor, weight]

    totals(blocks, context_sums, backoff, n_words, folder, "contexts")

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = Block(row)
                block.find_pairs()
                words, = answers(f"{folder}/words", block.number, [np.uint32])
                counts, _ = answers(f"{folder}/pairs", block.number, [np.uint32, np.uint8])
                sorted_divisor, sorted_weight = answers(f"{folder}/contexts", block.number, [np.float64, np.float64])
                divisor, weight = np.empty_like(sorted_divisor), np.empty_like(sorted_weight)
                divisor[block.context_order], weight[block.context_order] = sorted_divisor, sorted_weight
                probability = np.where(counts > 0, discounted(counts, pair_factors) / divisor[block.context],
                                       weight[block.context] * word_probabilities(words)[block.word])
                per_text = lambda v: np.add.reduceat(v, block.starts)
                base = np.log10((words + 1.0) / (n_train + n_types + 1))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": block.docs["doc_id"], "held_out": ~block.docs["learned"], "n_tokens": block.docs["n_tokens"],
                    "n_known": per_text((words > 0)[block.tokens].astype(np.int64)),
                    "train_tokens": np.full(len(block.docs), n_train, np.int64), "base_score": per_text(base[block.tokens]),
                    "score": per_text(np.log10(probability)[block.pair_of])})

    return blocks.mapInArrow(score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                                    "base_score double, score double")
