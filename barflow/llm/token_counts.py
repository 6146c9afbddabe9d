"""Exact token counts at every prefix of a text.

The counts answer how long a text is, where to cut it for a budget, and what a part
of it costs, without encoding anything again.

They come from a dynamic program over prefixes. The tokens of a prefix are those of a
shorter prefix and one more token, and only one token fits: the one that the tokenizer
would not merge with the token before it. So each prefix needs its last token and one
addition. A word's last token carries the mark of a word's end, inner ones do not; both
are kept. White space always ends a token, so a task solves each distinct word once and
a text's counts are sums over its words.

Prefixes are measured in code points. A prefix that would part a letter from the marks on it
counts as the prefix with all of them. Strings of special tokens count as one token
once complete, as in the library. A null text is an empty one.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from barflow.llm.encode import BYTE_CHARS, CLOSING, PLAIN, PRINTABLE, SPLIT_BY_WORD

COUNT = np.dtype("<i4")
CHARS_AT_ONCE = 2_000_000
CHAR_BYTES = {chr(b): b for b in PRINTABLE} | {chr(c): b for b, c in BYTE_CHARS.items()}


def joins_back(char: str) -> bool:
    """Whether a character can merge with those before it into one: marks, and the later parts of Hangul syllables."""
    return unicodedata.category(char)[0] == "M" or "ᅠ" <= char <= "ᇿ"


class Neighbours(dict):
    """(token, next token) as one number: 1 if the tokenizer leaves the two as they are inside a word, plus 2 if at its end."""

    def __init__(self, config: dict, ending, names: list[str]):
        from tokenizers.models import BPE

        self.mark, self.names, self.ending = config["end_of_word_suffix"], names, ending
        self.inner = BPE(vocab=config["vocab"], merges=[tuple(m) for m in config["merges"]])

    def __missing__(self, key: int) -> int:
        before, token = map(self.names.__getitem__, divmod(key, len(self.names)))
        kept = [*filter(None, [before]), token]
        self[key] = (([t.value for t in self.inner.tokenize(before + token)] == kept)
                     + 2 * ([t.value.removesuffix(self.mark) for t in self.ending.tokenize(before + token)] == kept))
        return self[key]


class PrefixCounter:
    """Counts for tokenizers with byte-level merges inside words and a mark at their end; remembers ``max_words`` words."""

    def __init__(self, config: str, max_words: int = 300_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        parts = json.loads(config)
        model, steps = parts["model"], parts["pre_tokenizer"].get("pretokenizers", [parts["pre_tokenizer"]])
        mark = model.get("end_of_word_suffix")
        if not mark or not any(step.get("pattern", {}).get("Regex") == SPLIT_BY_WORD for step in steps):
            raise ValueError("the tokenizer must split at white space and mark the ends of words")
        self.tokenizer = Tokenizer.from_str(config)
        self.specials = [t["content"] for t in parts["added_tokens"]]
        # Every beginning of a token is a node, the empty one node 0. An edge is a node and a byte.
        tokens = {t.removesuffix(mark) for t in model["vocab"]}
        names = sorted({t[:i] for t in tokens for i in range(len(t) + 1)})
        nodes = {name: i for i, name in enumerate(names)}
        edges = sorted((nodes[name[:-1]] << 8 | CHAR_BYTES.get(name[-1], 0), i) for i, name in enumerate(names) if i)
        self.edges, self.targets = np.array(edges).T.copy()
        self.is_token = np.array([name in tokens for name in names])
        self.fits = Neighbours(model, self.tokenizer.model, names)
        self.max_words = max_words
        self.words: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {"": b""}

    def counts(self, texts: Iterable[str | None]) -> list[np.ndarray]:
        """For each text, the number of tokens of its first 0, 1, 2, ... characters."""
        split = [(text or "").replace("\n", " ").split(" ") for text in texts]
        if len(self.words) > self.max_words:
            self.words.clear()
        if len(self.fits) > 4 * self.max_words:
            self.fits.clear()
        self._learn({word for words in split for word in words if word not in self.words})
        gap = bytes(COUNT.itemsize)
        return [np.cumsum(np.frombuffer(gap + gap.join([self.words[word] for word in words]), COUNT), dtype=COUNT) for words in split]

    def _learn(self, new: set[str]) -> None:
        """Store by how much the count grows with each character of the new words."""
        letters = list({run.lower() for word in new for run in PLAIN.findall(word)})
        self.pieces = {"": b""} | dict(zip(letters, self._solve(letters)))
        for word in new:
            core = word.rstrip(CLOSING)
            if core and core.lower() in self.pieces and PLAIN.fullmatch(core):
                self.words[word] = self.pieces[core.lower()] + self._piece(word[len(core):])
            else:
                self.words[word] = np.diff(self._odd_word(word), prepend=0).astype(COUNT).tobytes()

    def _piece(self, piece: str) -> bytes:
        if piece not in self.pieces:
            self.pieces[piece], = self._solve([piece])
        return self.pieces[piece]

    def _odd_word(self, word: str) -> list[int]:
        """Counts of all prefixes of a string without spaces, from the first character on."""
        found, rest = [], word
        while rest:
            at, special = min(((rest.find(s), s) for s in self.specials if s in rest), default=(len(rest), ""))
            base = found[-1] if found else 0
            found += [base + n for n in self._without_specials(rest[:at + len(special)])]
            if special:
                found[-1] = (found[-1 - len(special)] if len(found) > len(special) else 0) + 1
            rest = rest[at + len(special):]
        return found

    def _without_specials(self, text: str) -> list[int]:
        """Counts of all prefixes where no special token is looked for."""
        if text.isascii() and text.isprintable():
            clusters, forms = list(text), list(text.lower())
        else:
            clusters = []
            for char in text:
                if clusters and joins_back(char):
                    clusters[-1] += char
                else:
                    clusters.append(char)
            forms = list(map(self.tokenizer.normalizer.normalize_str, clusters))
        whole = "".join(forms)
        steps = np.zeros(len(whole) + 1, COUNT)
        for _, (start, end) in self.tokenizer.pre_tokenizer.pre_tokenize_str(whole):
            piece = whole[start:end]
            if piece[0] == "'" and piece[-1].isalpha():  # a contraction falls apart when cut
                cut = [len(self.tokenizer.encode(piece[:i], add_special_tokens=False).ids) for i in range(len(piece) + 1)]
                steps[start + 1:end + 1] = np.diff(cut)
            else:
                steps[start + 1:end + 1] = np.frombuffer(self._piece(piece), COUNT)
        by_end, found, end = np.cumsum(steps).tolist(), [], 0
        for cluster, form in zip(clusters, forms):
            end += len(form)
            found += [by_end[end]] * len(cluster)
        return found

    def _solve(self, pieces: list[str]) -> list[bytes]:
        """The dynamic program over all prefixes of many words or runs of symbols at once."""
        if not pieces:
            return []
        data = [piece.encode() for piece in pieces]
        sizes = np.array(list(map(len, data)))
        flat = np.frombuffer(b"".join(data), np.uint8)
        number = np.repeat(np.arange(len(data)), sizes)
        first = np.cumsum(sizes) - sizes
        offset = np.arange(len(flat)) - first[number]
        # Every token in the pieces: where it starts, how long it is, its node.
        at, node, found, length = np.arange(len(flat)), np.zeros(len(flat), np.int64), [], 0
        while len(at):
            edge = node << 8 | flat[at + length]
            length += 1
            slot = np.minimum(np.searchsorted(self.edges, edge), len(self.edges) - 1)
            known = self.edges[slot] == edge
            at, node = at[known], self.targets[slot[known]]
            token = self.is_token[node]
            found.append((at[token], np.full(int(token.sum()), length), node[token]))
            more = offset[at] + length < sizes[number[at]]
            at, node = at[more], node[more]
        at, length, node = map(np.concatenate, zip(*found))
        order = np.argsort(offset[at], kind="stable")
        at, length, node = at[order], length[order], node[order]
        # States: per piece one for each prefix, the empty one included.
        state = at + number[at]
        last, inner, closed = (np.zeros(len(flat) + len(data), np.int64) for _ in range(3))
        bounds = np.searchsorted(offset[at], np.arange(int(sizes.max()) + 1))
        for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            here, there, token = state[low:high], state[low:high] + length[low:high], node[low:high]
            pairs, which = np.unique(last[here] * len(self.is_token) + token, return_inverse=True)
            fits = np.array([self.fits[pair] for pair in pairs.tolist()], np.int8)[which]
            inside, ends = (fits & 1).astype(bool), fits > 1
            last[there[inside]], inner[there[inside]] = token[inside], inner[here[inside]] + 1
            closed[there[ends]] = inner[here[ends]] + 1
        ends = np.append(flat[1:] & 0xC0 != 0x80, True)  # last bytes of characters
        counts, of = closed[np.flatnonzero(ends) + number[ends] + 1], number[ends]
        steps = np.diff(counts, prepend=0)
        starts = np.searchsorted(of, np.arange(len(data) + 1)) * COUNT.itemsize
        steps[starts[:-1] // COUNT.itemsize] = counts[starts[:-1] // COUNT.itemsize]
        packed = steps.astype(COUNT).tobytes()
        return [packed[low:high] for low, high in zip(starts[:-1].tolist(), starts[1:].tolist())]


_counters: dict[int, PrefixCounter] = {}


def counter(config: str) -> PrefixCounter:
    """This worker's counter for a tokenizer; kept between tasks."""
    key = hash(config)
    if key not in _counters:
        _counters.clear()
        _counters[key] = PrefixCounter(config)
    return _counters[key]


def cut_for(counts: np.ndarray, budget: int) -> int:
    """The length of the longest prefix of at most ``budget`` tokens."""
    return int(np.flatnonzero(counts <= budget)[-1])


def with_prefix_counts(docs: DataFrame, tokenizer: str, keep: list[str]) -> DataFrame:
    """``keep`` columns of ``docs`` and ``prefix_tokens``: the tokens of the first 0, 1, 2, ... characters of ``text``.

    ``tokenizer`` is the tokenizer's JSON text.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(tokenizer).counts
        for batch in batches:
            sizes = pc.fill_null(pc.utf8_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
            group = np.cumsum(sizes) // CHARS_AT_ONCE
            for part in np.unique(group):
                low, high = np.searchsorted(group, [part, part + 1]).tolist()
                found = count(batch["text"].slice(low, high - low).to_pylist())
                ends = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
                yield pa.RecordBatch.from_arrays([*(batch[c].slice(low, high - low) for c in keep),
                                                  pa.ListArray.from_arrays(ends, pa.array(np.concatenate(found)))], [*keep, "prefix_tokens"])

    schema = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in keep)
    return docs.select(*dict.fromkeys([*keep, "text"])).mapInArrow(run, f"{schema}prefix_tokens array<int>")
