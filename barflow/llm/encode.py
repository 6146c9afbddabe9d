"""Token ids of whole texts, with each distinct word encoded once per worker.

Corpora repeat their words, so a task keeps the ids of the words it has met and
only hands new ones to the tokenizer. This is exact for tokenizers that never
build a token across white space. Other tokenizers encode each text as a whole.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Iterable

import numpy as np

ID = np.dtype("<u4")
# Precomposed Latin letters: one letter run each, unchanged by NFC, lower-cased letter by letter.
PLAIN = re.compile("[A-Za-zÀ-ÖØ-öø-įıĲ-ɏ]+")
CLOSING = ",.!?;:"
SPLIT_BY_WORD = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def read_config(path: str | None = None) -> str:
    """The tokenizer file's JSON text, read where the job is planned and shipped to the tasks."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        return f.read()


# Byte-level vocabularies write bytes without a printable form as the characters from 256 on.
PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
BYTE_CHARS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in PRINTABLE)}


class WordEncoder:
    """Encodes texts to little-endian 32-bit token ids; remembers up to ``max_words`` words."""

    def __init__(self, config: str, max_words: int = 250_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(config)
        self.merges = self.tokenizer.model
        self.max_words = max_words
        self.closings = dict(zip(CLOSING, self._whole([*CLOSING]))) | {"": b""}
        self.words: dict[str, bytes] = dict(self.closings)
        steps = json.loads(config).get("pre_tokenizer") or {}
        steps = steps.get("pretokenizers", [steps])
        self.by_word = any(step.get("pattern", {}).get("Regex") == SPLIT_BY_WORD for step in steps)

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """The ids of each text, as bytes; a null text has none."""
        texts = [t or "" for t in texts]
        if not self.by_word:
            return self._whole(texts)
        out = []
        for text in texts:
            words = text.replace("\n", " ").split(" ")
            ids = list(map(self.words.get, words))
            if None in ids:
                if len(self.words) > self.max_words:
                    self.words = dict(self.closings)
                    self._learn(set(words))
                else:
                    self._learn({word for word, known in zip(words, ids) if known is None})
                ids = map(self.words.__getitem__, words)
            out.append(b"".join(ids))
        return out

    def _whole(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch(texts, add_special_tokens=False)
        return [np.array(e.ids, ID).tobytes() for e in found]

    def _learn(self, new: set[str]) -> None:
        words, tokenize = self.words, self.merges.tokenize
        odd = []
        for word in new:
            core = word.rstrip(CLOSING)
            tail = word[len(core):]
            if not PLAIN.fullmatch(core) or tail and tail not in words:
                odd.append(word)
                continue
            core = core.lower()
            if not core.isascii():
                core = core.encode().decode("latin-1").translate(BYTE_CHARS)
            ids = struct.pack(f"<{len(found := tokenize(core))}I", *[token.id for token in found])
            words[word] = ids + words[tail] if tail else ids
        if odd:
            words.update(zip(odd, self._whole(odd)))


_encoders: dict[int, WordEncoder] = {}


def encoder(config: str) -> WordEncoder:
    """This worker's encoder for a tokenizer; kept between tasks."""
    key = hash(config)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = WordEncoder(config)
    return _encoders[key]
