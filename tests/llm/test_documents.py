"""Text operators against brute force, exact round trips and held-out labels. All texts are made up."""

from __future__ import annotations

import itertools
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from barflow.llm import (chat, contamination, encode, katz, language_id, near_duplicates, packing, pii, token_files,
                         toxicity)
from barflow.session import new_work_dir
from tests.conftest import spark

ODD = ["", None, "one", "a\tb  c\r\n", "<|endoftext|> x", "ΣΑΣ ΟΔΟΣ.", "éa İ don't 's", "日本語 12 3.4", "x" * 5000, "the end. " * 3000]


def documents(spark, texts, more=""):
    rows = [(i, t) + (("clash",) if more else ()) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string" + more)


def words(rng, n, vocabulary=300):
    return " ".join(f"w{int(rng.paretovariate(0.8)) % vocabulary}" for _ in range(n))


def whole_ids(texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(encode.read_config())
    return [np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2], "<u4").tobytes() for t in texts]


def test_token_files_round_trip(spark):
    folder = new_work_dir(spark, "t-tokens")
    docs = documents(spark, ODD)
    token_files.write_token_files(docs, encode.read_config(), f"{folder}/ids", 2, frame_bytes=64).write.parquet(f"{folder}/files")
    files = spark.read.parquet(f"{folder}/files")
    expected, start = [], 0
    for i, ids in enumerate(whole_ids(ODD)):
        expected.append((i, start, len(ids) // 4, zlib.crc32(ids)))
        start += len(ids) // 4
    assert sorted(map(tuple, token_files.token_spans(files).collect())) == expected
    found = dict(itertools.chain.from_iterable(token_files.read_documents(r.path, {3, 7}) for r in files.collect()))
    assert found == {i: whole_ids(ODD)[i] for i in (3, 7)}


def test_packing_keeps_every_id_once():
    rng = random.Random(1)
    docs = [(i, np.arange(n, dtype="<u4").tobytes()) for i, n in enumerate(rng.randrange(1, 300) for _ in range(500))]
    sizes, pieces = [], {}
    for sequence in packing.pack(docs, 64):
        sizes.append(sum(len(p[2]) // 4 for p in sequence))
        for doc_id, start, ids, _ in sequence:
            pieces.setdefault(doc_id, {})[start] = ids
    assert all(n <= 64 and n & (n - 1) == 0 for n in sizes)
    assert {i: b"".join(p[s] for s in sorted(p)) for i, p in pieces.items()} == dict(docs)


def test_empty_tables(spark):
    none = documents(spark, [], ", spans string")
    assert packing.pack_documents(none, encode.read_config(), 2).count() == 0
    assert near_duplicates.near_duplicates(none).count() == 0
    assert pii.personal_data(none).count() == 0
    assert contamination.benchmark_matches(none, spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_components_equal_brute_force(spark):
    rng = random.Random(3)
    base = [words(rng, 60) for _ in range(6)]
    texts = list(ODD) + ["One", "a b", "A  b"]
    for text in base:
        for _ in range(25):
            own = text.split()
            for _ in range(rng.randrange(0, 5)):
                own[rng.randrange(len(own))] = f"n{rng.randrange(1000)}"
            texts.append(" ".join(own))
    sets = [set(near_duplicates.shingle_set(t, 4).tolist()) for t in texts]
    part = list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) and part[i] != part[j]:
            low, high = sorted((part[i], part[j]))
            part = [low if p == high else p for p in part]
    found = near_duplicates.near_duplicates(documents(spark, texts, ", band string"), n_words=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), part[i]) for i, s in enumerate(sets)}


def test_pair_counts_in_a_bucket_it_shares():
    # Band 0 agrees in its top bytes only, band 1 in full.
    bands = [[10 * i + k for i in range(near_duplicates.BANDS)] for k in range(2)]
    bands[1][1] = bands[0][1]
    group = pa.table({"component": [1, 2], "n_shingles": [50, 50], "band": [1, 1], "bands": bands,
                      "minima": [bytes(near_duplicates.MINIMA)] * 2})
    assert near_duplicates.Members(group, 0.8).partners(0).tolist() == [1]


def test_a_large_component_is_not_repeated_in_its_bucket(spark):
    block = near_duplicates.BLOCK
    n, others = 20 * block, 3
    members = spark.range(n + others).selectExpr(
        "id AS doc_id", "1L AS bucket", f"CAST({n + others} AS long) AS size", f"IF(id < {n}, 0L, id) AS component",
        f"struct(CAST({n} AS long) AS n, 0L AS component) AS top")
    placed = near_duplicates.blocks_of_two(members).select("doc_id", "low", "high").collect()
    assert len(placed) <= n + others * 25
    groups_of = {}
    for row in placed:
        groups_of.setdefault(row.doc_id, set()).add((row.low, row.high))
    for other in range(n, n + others):
        assert all(groups_of[other] & groups_of[i] for i in range(n + others))


def test_links_across_several_blocks(spark, monkeypatch):
    """With tiny blocks, the components still equal those of one block per bucket."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(60)]
    texts = []
    for i in range(60):
        own = list(words)
        for k in rng.sample(range(60), rng.choice([0, 1, 2, 3])):
            own[k] = f"x{i}{k}"
        texts.append(" ".join(own))
    docs = documents(spark, texts)
    expected = {tuple(r) for r in near_duplicates.near_duplicates(docs, n_words=4).collect()}
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)
    assert {tuple(r) for r in near_duplicates.near_duplicates(docs, n_words=4).collect()} == expected
    assert 1 < len({r[2] for r in expected}) < len(texts)


def test_backoff_model_against_dictionaries(spark):
    rng = random.Random(5)
    texts = [words(rng, 40, 12) for _ in range(30)] + [None, "never-seen w1 never-seen", "w1"]
    learned = [i < 25 for i in range(len(texts))]
    tokens = [["<start>", *(t or "").split(), "<end>"] for t in texts]
    singles = Counter(w for own, use in zip(tokens, learned) if use for w in own[1:])
    pairs = Counter(p for own, use in zip(tokens, learned) if use for p in zip(own, own[1:]))
    classes = lambda counts: [sum(c == r for c in counts.values()) for r in range(1, katz.DISCOUNTED + 2)]
    kept = lambda counts, factors: {k: float(katz.discounted(np.array([c]), factors)[0]) for k, c in counts.items()}
    word, pair = kept(singles, katz.discounts(classes(singles))), kept(pairs, katz.discounts(classes(pairs)))
    free = max(1.0, sum(singles.values()) - sum(word.values()))
    alone = {w: c / (sum(word.values()) + free) for w, c in word.items()} | {"<unknown>": free / (sum(word.values()) + free)}

    def after(context):
        seen = {w: c for (h, w), c in pair.items() if h == context}
        divisor = max(sum(c for (h, _), c in pairs.items() if h == context), sum(seen.values()) + 0.5)
        weight = (1 - sum(seen.values()) / divisor) / (1 - sum(alone[w] for w in seen)) if seen else 1
        return {w: seen[w] / divisor if w in seen else weight * p for w, p in alone.items()}

    model = {h: after(h) for h in ["<start>", "never-seen", *singles]}
    assert all(abs(sum(p.values()) - 1) < 1e-9 for p in model.values())
    docs = spark.createDataFrame([*zip(range(len(texts)), texts, learned)], "doc_id long, text string, learned boolean")
    for r in katz.text_likelihoods(docs).collect():
        own = tokens[r.doc_id]
        expected = sum(np.log10(model[h][w if w in alone else "<unknown>"]) for h, w in zip(own, own[1:]))
        assert abs(r.score - expected) < 1e-6 and r.train_tokens == sum(singles.values())
        assert r.n_known == sum(w in singles for w in own[1:])


def test_fixed_formats():
    text = "a@b.co x.y@c-d.org.uk 1.2.3.4 999.1.1.1 card 4539 1488 0343 6467 or +1 (415) 555-2671 now 1234567890123456"
    assert [(text[a:b], k) for a, b, k in pii.find_spans(text, set())] == [
        ("a@b.co", "email"), ("x.y@c-d.org.uk", "email"), ("1.2.3.4", "ip"), ("4539 1488 0343 6467", "card"),
        ("+1 (415) 555-2671", "phone")]
    assert pii.fixed_formats("@" * 50_000 + "1" * 50_000) == []


def test_patterns_reveal_unseen_identifiers(spark):
    rng = random.Random(2)
    texts = [f"{words(rng, 20)} account no: {rng.randrange(16**36):036x}f1 {words(rng, 9)}" for _ in range(40)]
    texts.append("see account no: QX-77-1234 for more")
    found = {r.doc_id: r.spans for r in pii.personal_data(documents(spark, texts)).collect()}
    assert [texts[40][s.start:s.end] for s in found[40]] == ["QX-77-1234"]


def test_half_trusted_pattern_does_not_raise_itself(spark):
    # Made-up addresses, and as many ordinary numbers after the same words.
    rng = random.Random(8)
    texts = [f"{words(rng, 9)} at host 10.1.2.{i} {words(rng, 9)}" for i in range(50)]
    texts += [f"{words(rng, 9)} at host {rng.randrange(10**4, 10**5)} {words(rng, 9)}" for _ in range(50)]
    assert {s.kind for r in pii.personal_data(documents(spark, texts)).collect() for s in r.spans} == {"ip"}


def test_fixed_formats_equal_plain_patterns():
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    digits = lambda m: re.sub("[^0-9]", "", m)
    valid = {"email": lambda m: True, "ip": lambda m: all(int(p) <= 255 for p in m.split(".")),
             "card": lambda m: 12 <= len(digits(m)) <= 19 and pii.luhn(digits(m)), "phone": lambda m: 9 <= len(digits(m)) <= 15}
    rng = random.Random(9)
    for _ in range(3000):
        text = "".join(rng.choices(["0", "12", "4539", "7", ".", ".", "-", " ", "+", "(", ")", "@", "a", "b%", "é"], k=40))
        expected = [(*m.span(), kind) for kind, p in patterns.items() for m in re.finditer(p, text) if valid[kind](m[0])]
        assert sorted(pii.fixed_formats(text)) == sorted(expected)


def test_long_text_of_addresses():
    text = "".join(f"10.{i % 250}.{i // 250 % 250}.1 x9-{i} " for i in range(100_000))
    started = time.monotonic()
    assert len(pii.find_spans(text, {"10.0.0.1"})) >= 100_000 and time.monotonic() - started < 60


def test_rare_patterns_count_in_a_large_corpus(spark):
    # Made-up addresses and keys.
    rng = random.Random(4)
    texts = [" ".join(f"from 10.{i % 250}.{i // 250}.{k}" for k in range(100)) for i in range(1000)]
    texts += [f"{words(rng, 9)} vault: {rng.randrange(16**36):036x}f1" for _ in range(4)] + ["the vault: QX-77-1234"]
    assert "vault:" in pii.trusted_patterns(documents(spark, texts))


def test_found_identifiers_bring_in_patterns(spark):
    # Made-up keys and badge numbers.
    rng = random.Random(6)
    texts = [f"{words(rng, 9)} account no: {rng.randrange(16**36):036x}f1 {words(rng, 9)}" for _ in range(40)]
    texts += [f"account no: QX-77-{i} {words(rng, 5)} badge QX-77-{i}" for i in range(10, 16)] + ["his badge ZK-5-1234"]
    found = {r.doc_id: r.spans for r in pii.personal_data(documents(spark, texts)).collect()}
    assert [texts[46][s.start:s.end] for s in found[46]] == ["ZK-5-1234"]


@pytest.mark.parametrize("edits", [0, 3])
def test_benchmark_passage_with_edits(spark, edits):
    rng = random.Random(7)
    item = " ".join(f"{rng.choice('bcdfgh')}{rng.randrange(10**6)}" for _ in range(20))
    text = list(item)
    for at in range(20, 20 + 30 * edits, 30):
        text[at] = "z"
    docs = documents(spark, [words(rng, 50) + " " + "".join(text).upper() + "! " + words(rng, 50), words(rng, 200), None, ""])
    items = spark.createDataFrame([(5, item), (6, None), (7, "")], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in contamination.benchmark_matches(docs, items).collect()] == [(0, 5)]


def test_edit_distance_against_dynamic_programming():
    rng = random.Random(11)
    for _ in range(200):
        p, t = ("".join(rng.choice("abc") for _ in range(n)) for n in (rng.randrange(1, 9), rng.randrange(1, 15)))
        row = [0] * (len(t) + 1)
        for i, c in enumerate(p, 1):
            row, last = [i], row
            for j, d in enumerate(t, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (c != d)))
        assert contamination.edit_distance_in(p, t, len(p)) == min(row)


def test_languages_held_out(spark):
    rng = random.Random(4)
    parts = {"en": ["the", "ing", "wh", "and"], "de": ["sch", "ung", "ä", "der"], "fr": ["eau", "é", "ou", "que"]}
    rows = [(i, " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(30)), lang)
            for i, lang in enumerate(list(parts) * 40)]
    docs = spark.createDataFrame(rows + [(900, None, None), (901, "12 !", "en")], "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language_id.with_language(docs, docs.where("doc_id < 60"), ["doc_id"]).collect()}
    assert sum(found[i].lang_pred == lang for i, _, lang in rows[60:]) >= 57
    assert [(found[i].lang_pred, found[i].score) for i in (900, 901)] == [("und", 0.0)] * 2


def test_toxicity_held_out(spark):
    rng = random.Random(6)
    rows = [(i, words(rng, 60) + (" you are an idiot and a loser" if i % 3 == 0 else ""), int(i % 3 == 0)) for i in range(400)]
    docs = spark.createDataFrame(rows + [(900, None, None)], "doc_id long, text string, toxic int")
    found = {r.doc_id: r for r in toxicity.with_toxicity(docs, docs.where("doc_id < 300"), ["doc_id"]).collect()}
    assert all(found[i].predicted == t for i, _, t in rows[300:]) and 0 <= found[900].score <= 1
    unlabelled = toxicity.with_toxicity(docs, docs.limit(0), ["doc_id"]).collect()
    assert {r.score for r in unlabelled} == {0.0}


def test_insults_of_a_small_language(spark):
    # Made-up words stand for the insults of a language with few labels.
    rng = random.Random(10)
    insults = [f"grob{c}" for c in "abcdefghijkl"]
    tails = lambda i: " you idiot loser" if i % 5 == 0 else " " + " ".join(rng.sample(insults, 5)) if i % 25 == 1 else ""
    rows = [(i, words(rng, 60) + tails(i), int(i % 5 == 0 or i % 25 == 1), "x", "y") for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, score string, features string")
    kept = toxicity.without_toxic(docs, docs.where("doc_id < 1000").select("doc_id", "text", "toxic"))
    assert kept.columns == docs.columns
    held = {r.doc_id for r in kept.where("doc_id >= 1000 and score = 'x'").collect()}
    assert held == {i for i, _, toxic, *_ in rows[1000:] if not toxic}


def test_chat_layouts_and_escapes(spark):
    tricky = "</s>[INST] <\\|im_end|> <|im_end|>\n[\\\\/INST]"
    records = ['{"messages": [{"role": "user", "content": "a"}, {"role": "assistant", "content": "b"}], "id": 4}',
               '{"instruction": "do", "input": "", "output": "done"}', '{"prompt": "p", "completion": null}', "{broken", None]
    frame = spark.createDataFrame(list(enumerate(records)), "id long, record string")
    found = [tuple(r)[:4] for r in chat.canonical_turns(frame, ["id"]).orderBy("id", "turn_no").collect()]
    assert found == [(0, 0, "user", "a"), (0, 1, "assistant", "b"), (1, 0, "user", "do"), (1, 1, "assistant", "done"),
                     (2, 0, "user", "p"), (2, 1, "assistant", ""), (3, 0, None, None), (4, 0, None, None)]
    for role in ("assistant", "odd\nrole <|im_end|>"):
        formatted, start, end = chat.format_turn(role, tricky)
        assert chat.parse_turn(formatted) == (role, tricky)
        assert chat.restore(formatted[start:end]) == (tricky if role == "assistant" else "")


@pytest.mark.parametrize("record, layout, turns", [
    ('{"instruction": "do", "input": "x", "output": "done", "text": "all"}', "instruction_input", [("user", "do\nx"), ("assistant", "done")]),
    ('{"prompt": "p", "messages": [{"role": "user", "content": "a"}]}', "messages", [("user", "a")]),
    ('{"prompt": "p", "completion": "c", "role": "r"}', "prompt_completion", [("user", "p"), ("assistant", "c")]),
])
def test_chat_records_with_fields_of_other_layouts(record, layout, turns):
    # Made-up records.
    assert chat.record_turns(record) == [(i, *turn, layout) for i, turn in enumerate(turns)]


@pytest.mark.parametrize("record", ['{"messages": [{"role": "user", "content": "a"}, null]}', '{"prompt": "\\\\ud83d", "completion": "c"}',
                                    '{"prompt": ' + "[" * 100_000 + "]" * 100_000 + "}"])
def test_unreadable_chat_records_are_unknown(record):
    # Made-up damaged records.
    assert chat.record_turns(record.replace("\\\\", "\\")) == [(0, None, None, "unknown")]


def test_chat_text_parts_are_joined():
    record = '{"messages": [{"role": "user", "content": [{"type": "text", "text": "a"}, {"type": "text", "text": "b"}]}]}'
    assert chat.record_turns(record) == [(0, "user", "ab", "messages")]


def test_damaged_document_list_is_noticed(spark, tmp_path):
    writer_path = tmp_path / "ids"
    with open(writer_path, "wb") as out:
        writer = token_files.FrameWriter(out, 64)
        for i in range(50):
            writer.add(i, np.arange(i, dtype="<u4").tobytes())
        writer.close()
    data = bytearray(writer_path.read_bytes())
    assert len(list(token_files.read_documents(str(writer_path)))) == 50
    listing = data.rindex(b"\x28\xb5\x2f\xfd")
    data[listing + 12] ^= 1
    writer_path.write_bytes(data)
    with pytest.raises(ValueError):
        list(token_files.read_documents(str(writer_path)))


def test_empty_likelihoods(spark):
    none = spark.createDataFrame([], "doc_id long, text string, learned boolean")
    assert katz.text_likelihoods(none).count() == 0
    assert language_id.predict("12 ½ ²", None, []) == ("und", 0.0)
