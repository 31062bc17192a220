"""Token ids of whole texts, from a tokenizer file.

Byte-level BPE works on one word at a time, so the words of a text, cut at
single spaces, are looked up in a bounded table of words already encoded. New
words are put together from parts (letters, digits, signs, line ends) that other
words share, and so are texts with runs of white space. Special tokens and other
kinds of tokenizer take the tokenizer's own way through the whole text.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Callable

import numpy as np
import regex
from tokenizers import Tokenizer
from tokenizers.models import BPE

from cuadra.llm.byte_bpe import SPLIT_PATTERN
from cuadra.llm.worker_memory import keep

#: Words and parts remembered by each worker process (about 170 bytes each), and
#: how long they may be.
MAX_WORDS, MAX_CHARS = 1_200_000, 40

_SPLIT = regex.compile(SPLIT_PATTERN).findall
#: Latin, Greek and Cyrillic texts with their punctuation. Which other characters are
#: letters or digits depends on the Unicode version, so the tokenizer must say it.
_COMMON = regex.compile(r"[\x00-\u052f\u2000-\u206f]*+").fullmatch


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in byte-level vocabularies: the byte's
    own character if it is printable, else the next one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + k) for k, b in enumerate(others)}


_LETTERS = _byte_letters()
_SPACE = _LETTERS[32]


def byte_values() -> dict[str, int]:
    """The byte that each letter of byte-level vocabularies stands for."""
    return {letter: byte for byte, letter in _LETTERS.items()}


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """The path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, each with an end id."""

    def __init__(self, path: str, end_id: int = 0, max_words: int = MAX_WORDS):
        self.max_words = max_words
        self.tokenizer = Tokenizer.from_file(path)
        self.end = np.uint32(end_id).tobytes()
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        split = spec.get("pre_tokenizer") or {}
        self.by_word = (
            split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
            and spec["model"]["type"] == "BPE" and not spec.get("normalizer")
        )
        if self.by_word:  # its own tables of words and parts replace the model's
            merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
            self.model = BPE(vocab=spec["model"]["vocab"], merges=merges, cache_capacity=0)
        special = [t["content"] for t in spec.get("added_tokens", [])]
        self.by_word &= not any(" " in t or not t or t.isalpha() for t in special)
        self.special = regex.compile("|".join(map(regex.escape, special)) or "(?!)").search
        self.words = _Known(self.word)
        self.parts = _Known(self.part)

    def _ids(self, letters: str) -> bytes:
        return array("I", [t.id for t in self.model.tokenize(letters)]).tobytes()

    def part(self, part: str) -> bytes:
        """The ids of a part that the split pattern cuts out."""
        return self._ids(part.encode().decode("latin-1").translate(_LETTERS))

    def word(self, word: str) -> bytes | None:
        """The ids of a word with the space before it; None if it can't stand alone."""
        if word.isascii() and word.isalpha():
            return self._ids(_SPACE + word)
        if not word or word[0].isspace() or word[-1].isspace() or self.special(word):
            return None
        if word[-1] in ".," and word.isascii() and word[:-1].isalpha():
            return self.words[word[:-1]] + self.parts[word[-1]]
        if not _COMMON(word):
            return b"".join(self._ids(part) for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(" " + word))
        first, *others = _SPLIT(" " + word)
        if not others:
            return self.part(first)
        return self.words[first[1:]] + b"".join(map(self.parts.__getitem__, others))

    def whole(self, text: str) -> bytes:
        """The ids of a text with any white space."""
        if self.by_word and _COMMON(text) and not self.special(text):
            return b"".join(map(self.parts.__getitem__, _SPLIT(text)))
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: str | None) -> bytes:
        """The ids of the text and the end id; a null text is empty."""
        if len(self.words) + len(self.parts) >= self.max_words:
            self.words.clear()
            self.parts.clear()
        first, _, rest = (text or "").partition(" ")
        if not self.by_word or first[-1:].isspace() or (not first and rest):
            return self.whole(text or "") + self.end
        try:
            ids = b"".join(map(self.words.__getitem__, rest.split(" "))) if " " in (text or "") else b""
        except TypeError:  # a word that can't stand alone
            return self.whole(text) + self.end
        return self.whole(first) + ids + self.end


class _Known(dict):
    """Ids by word or part; long ones and words across lines, which hardly ever
    come again, are not kept."""

    def __init__(self, encode: Callable[[str], bytes | None]):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes | None:
        ids = self.encode(word)
        if len(word) <= MAX_CHARS and (word == "\n" or "\n" not in word):
            self[word] = ids
        return ids


def encoder_for(path: str, end_id: int = 0, max_words: int = MAX_WORDS) -> TextEncoder:
    """This process's encoder for a tokenizer file; it keeps up to ``max_words``
    known words until a task of another kind runs."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return keep((path, end_id, max_words), lambda: TextEncoder(path, end_id, max_words))
