"""Byte-level BPE encoding and decoding by a file of token ranks.

A text is cut by the split pattern, and each piece is encoded by itself. Merging
the lowest-ranked neighbours again and again gives the one row of tokens in which
every two neighbours, merged alone, stay as they are. So a piece needs no merging:
an automaton over the vocabulary, whose bytes stand as Latin-1 letters, finds the
longest token at every position, and the encoder walks from left to right, taking
the longest token that can follow the one before it and stepping back where none
can. A position that led nowhere is not tried twice, so time grows with length.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Contractions, words, numbers, other signs, and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Pieces that each worker process remembers, and how long they may be.
MAX_PIECES, MAX_PIECE_CHARS = 1_000_000, 40
#: Neighbouring tokens whose compatibility each worker process remembers.
MAX_PAIRS = 500_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks from lines of base64 and a number."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in f if line.strip())}


class ByteBpe:
    """Encodes texts to token ids, and ids to bytes. A token's id is its rank."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.unmerged = max(self.tokens, default=0) + 1  # the rank of neighbours that form no token
        self.split = regex.compile(pattern).findall
        self.vocabulary = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.vocabulary.add_word(token.decode("latin-1"), rank)
        self.vocabulary.make_automaton()
        self.compatible = lru_cache(MAX_PAIRS)(self._compatible)
        self.shorter = lru_cache(len(ranks))(self._shorter)
        self.pieces = _Pieces(self)

    def merged(self, piece: bytes) -> list[int]:
        """The tokens left when the lowest-ranked neighbours are merged, first ones
        first, until no two neighbours form a token. Slow; for short pieces."""
        parts = [piece[i : i + 1] for i in range(len(piece))]
        ranks = [self.ranks.get(a + b, self.unmerged) for a, b in zip(parts, parts[1:])]
        while ranks and (lowest := min(ranks)) < self.unmerged:
            i = ranks.index(lowest)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del ranks[i]
            if i:
                ranks[i - 1] = self.ranks.get(parts[i - 1] + parts[i], self.unmerged)
            if i < len(ranks):
                ranks[i] = self.ranks.get(parts[i] + parts[i + 1], self.unmerged)
        return [self.ranks[p] for p in parts]

    def _compatible(self, before: int | None, token: int) -> bool:
        """Whether the token can follow another one, or begin a piece."""
        if before is None:
            return self.merged(self.tokens[token]) == [token]
        return self.merged(self.tokens[before] + self.tokens[token]) == [before, token]

    def _shorter(self, token: int) -> int | None:
        """The longest other token that the token begins with."""
        letters = self.tokens[token]
        return next((self.ranks[letters[:n]] for n in range(len(letters) - 1, 0, -1) if letters[:n] in self.ranks), None)

    def encode_piece(self, piece: bytes) -> list[int]:
        """The tokens of one piece, as merging would leave them."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        letters = piece.decode("latin-1")
        path = [token for _, token in self.vocabulary.iter_long(letters)]
        if all(map(self.compatible, [None, *path], path)):
            return path
        longest = [0] * len(piece)
        for end, token in self.vocabulary.iter(letters):
            longest[end + 1 - len(self.tokens[token])] = token  # matches come by their end, so the longest is last
        path = []
        at, token, dead = 0, longest[0], bytearray(len(piece) + 1)
        while True:
            before = path[-1] if path else None
            while token is not None and (dead[at + len(self.tokens[token])] or not self.compatible(before, token)):
                token = self.shorter(token)
            if token is not None:
                path.append(token)
                at += len(self.tokens[token])
                if at == len(piece):
                    return path
                token = longest[at]
            elif path:
                dead[at] = 1
                last = path.pop()
                at -= len(self.tokens[last])
                token = self.shorter(last)
            else:
                raise ValueError("the vocabulary lacks single bytes")

    def encode(self, text: str | None) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        if len(self.pieces) > MAX_PIECES:
            self.pieces.clear()
        return b"".join(map(self.pieces.__getitem__, self.split(text))) if text else b""

    def decode(self, ids: bytes | None) -> bytes:
        """The bytes that ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))


class _Pieces(dict):
    """Pieces already encoded; long ones are not kept."""

    def __init__(self, coder: ByteBpe):
        super().__init__()
        self.coder = coder

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(self.coder.encode_piece(piece.encode()), "<u4").tobytes()
        if len(piece) <= MAX_PIECE_CHARS:
            self[piece] = ids
        return ids


@lru_cache(2)
def coder_for(path: str, pattern: str = SPLIT_PATTERN) -> ByteBpe:
    """This process's coder for a file of ranks; it keeps known pieces."""
    return ByteBpe(read_ranks(path), pattern)


def _applied(method: str, column: Column | str, path: str, pattern: str) -> Column:
    """The coder's method on every value of a column, as binary values."""

    def run(values: pa.Array) -> pa.Array:
        apply = getattr(coder_for(path, pattern), method)
        return pa.array([apply(value.as_py()) for value in values], pa.binary())

    return F.arrow_udf(run, "binary")(column)


def encode_text(text: Column | str, ranks_file: str, pattern: str = SPLIT_PATTERN) -> Column:
    """The tokens of every whole text as little-endian unsigned 32-bit integers,
    without special tokens. A null or empty text has none (an empty value).
    ``ranks_file`` must be readable by every executor."""
    return _applied("encode", text, ranks_file, pattern)


def decode_ids(ids: Column | str, ranks_file: str) -> Column:
    """The bytes that ids stand for: the text in UTF-8, if they are all of its ids.

    Null ids stand for no bytes; ids outside the vocabulary are an error."""
    return _applied("decode", ids, ranks_file, SPLIT_PATTERN)
