"""Merkle manifests, periodic runs and token counts against brute force. All texts are made up."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from barflow.llm import encode, merkle, runs, token_counts
from tests.conftest import spark

DOCS = "doc_id long, source string, lang string, n_chars int, text string, place string"


def joined(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """The root of a list of digests, level by level."""
    while len(nodes) > 1:
        nodes = [joined(*nodes[i:i + merkle.FANOUT]) for i in range(0, len(nodes), merkle.FANOUT)]
    return nodes[0]


def leaf(row):
    return joined(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


@pytest.mark.parametrize("n", [1, 2, 3, 4, 100, merkle.BLOCK + 1])
def test_blocks_lead_to_the_root_of_the_plain_tree(n):
    leaves = [joined(str(i)) for i in range(n)]
    nodes, size = leaves, n
    while size > 1:
        levels = min(merkle.HEIGHT, merkle.levels_above(size))
        nodes = [merkle.combine(nodes[i:i + merkle.BLOCK], levels)[0] for i in range(0, len(nodes), merkle.BLOCK)]
        size = -(-size // merkle.BLOCK)
    assert nodes == [tree(leaves)]


def test_manifest_and_proofs(spark):
    # One source is larger than a block; others are null, single, or hold repeated and null ids.
    rows = [(i, "wide", None, i, f"text {i}\n", "x") for i in range(merkle.BLOCK + 10)]
    rows += [(5, None, "en", None, None, "x"), (5, None, "en", None, None, "x"), (None, "ß", "", 0, "é", "x"), (-1, "ß", "", 0, "", "x")]
    by_source = {}
    for row in rows:
        by_source.setdefault(row[1], []).append(row)
    subroots = {s: tree([leaf(r) for r in sorted(own, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))])
                for s, own in by_source.items()}
    root = tree([subroots[s] for s in sorted(subroots, key=lambda s: (s is not None, (s or "").encode()))])
    found = merkle.manifest(spark.createDataFrame(rows, DOCS).repartition(5), ["doc_id", "source", "place"])
    found = found.withColumn("folded", merkle.folded("leaf", "proof")).collect()
    assert len(found) == len(rows) and {r.folded for r in found} == {r.root for r in found} == {root}
    assert all(r.subroot == subroots[r.source] for r in found)
    assert sorted(r.leaf for r in found) == sorted(map(leaf, rows))


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    assert merkle.manifest(none).count() == 0
    assert runs.with_runs(none).count() == 0
    assert token_counts.with_prefix_counts(none, encode.read_config(), ["doc_id"]).count() == 0


def plain_runs(words, min_words, min_repeats):
    found = []
    for q in range(1, len(words) // min_repeats + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            length, part = j - i + q, words[i:j + q]
            smallest = all(any(a != b for a, b in zip(part, part[d:])) for d in range(1, q))
            if j > i and length >= max(min_words, min_repeats * q) and smallest:
                found.append((i, length, q))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("min_words, min_repeats", [(24, 3), (6, 2), (4, 4)])
def test_runs_equal_brute_force(min_words, min_repeats):
    rng = random.Random(min_words)
    for _ in range(150):
        texts = []
        for _ in range(4):
            words = []
            while len(words) < rng.choice([0, 5, 40, 150]):
                unit = [rng.choice("abc"[:rng.randrange(1, 4)]) for _ in range(rng.randrange(1, 12))]
                words += (unit * rng.randrange(1, 9))[:rng.randrange(1, 80)]
            texts.append(words)
        found = [own for _, own in runs.text_runs((" ".join(w) for w in texts), min_words, min_repeats)]
        assert found == [plain_runs(words, min_words, min_repeats) for words in texts]


def test_collapsed_texts(spark):
    texts = ["x " + "a b\u00a0c\t" * 30 + "y", None, " \n ", "la " * 50_000, "a b c d"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    found = {r.doc_id: r for r in runs.with_runs(docs).collect()}
    assert [found[i].collapsed for i in range(5)] == ["x a b\u00a0c y", "", "", "la", "a b c d"]
    assert tuple(found[0].strongest) == (1, 60, 2) and tuple(found[3].strongest) == (0, 50_000, 1)
    assert found[1].runs == [] and found[4].strongest is None


def test_counts_at_every_prefix(spark):
    texts = ["", None, "one", "a\tb  c\r\n", "!!<|endoftext|>!x<|startoftext|><|endoftext|", "ΣΑΣ ΟΔΟΣ.", "éa İ don't 's",
             "we're 're''s '''re !'s 'd'll", "日本語 12 3.4 한국어 ᄒ", "café x ́a", "http://a.b/c?d=e&f=12 ### \x1c\x85\xa0y"]
    rng = random.Random(3)
    texts += ["".join(rng.choices("abcdeinorstABé'ß12.,!<|> \n\t🎉日한́İñ$#", k=30)) for _ in range(60)]
    counter = token_counts.PrefixCounter(encode.read_config())
    whole = lambda text: len(counter.tokenizer.encode(text, add_special_tokens=False).ids)
    for text, counts in zip(texts, counter.counts(texts)):
        text = text or ""
        ends = [i for i in range(len(text) + 1) if not (0 < i < len(text) and token_counts.joins_back(text[i]))]
        assert len(counts) == len(text) + 1 and [counts[i] for i in ends] == [whole(text[:i]) for i in ends]
        assert counts[token_counts.cut_for(counts, 3)] <= 3
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, prefix_tokens int")
    found = token_counts.with_prefix_counts(docs, encode.read_config(), ["doc_id"]).collect()
    assert {r.doc_id: r.prefix_tokens[-1] for r in found} == {i: whole(t or "") for i, t in enumerate(texts)}
