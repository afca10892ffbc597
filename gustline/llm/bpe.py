"""Byte-level BPE encoding and decoding with exact merges in linear time.

A text is cut into pre-tokens by the usual letters/digits/symbols pattern. In
each pre-token an Aho-Corasick automaton finds the longest token starting at
every byte. The encoder takes those longest tokens from left to right, keeps
one only if it is *compatible* with the token before it (merging the two from
single bytes would leave the border between them), and otherwise tries the
next shorter token or steps back. The result is what repeated merging gives.
Decoding gathers token bytes from one byte string through an offset table.

Edge cases: a null or empty text has no ids and decodes to the empty text.
Texts are processed whole, whatever their length.
"""

from __future__ import annotations

import functools
import json
import re
from array import array

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from gustline.llm.batches import add_columns

#: The pre-token pattern of byte-level BPE vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A space inside a run of white space, where a text can't be cut beforehand.
INNER_SPACE = re.compile(r"\s (?:\s|$)")

#: Words, and pre-tokens, whose ids a worker remembers, besides those of one text.
REMEMBERED = 400_000


def printable_bytes() -> dict[str, int]:
    """The characters that stand for bytes in vocabulary files: a visible
    Latin-1 character is itself, the other bytes follow from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteBpe:
    """A vocabulary with its merges, read from a tokenizer's JSON text.

    Tokens are numbered here in merge order (single bytes first), since the
    compatibility rule compares which merge comes earlier; ``ids`` maps that
    number to the vocabulary's id.
    """

    def __init__(self, spec: str):
        model = json.loads(spec)
        added = {t["content"]: t["id"] for t in model["added_tokens"]}
        vocab, merges = model["model"]["vocab"], model["model"]["merges"]
        to_byte = printable_bytes()

        def raw(token: str) -> str:
            return "".join(chr(to_byte[c]) for c in token)

        number = {chr(b): b for b in range(256)}
        self.ids = [0] * 256
        for c, b in to_byte.items():
            self.ids[b] = vocab[c]
        self.halves = [(b, b) for b in range(256)]
        self.merged: dict[tuple[int, int], int] = {}
        for merge in merges:
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            pair, token = (number[raw(left)], number[raw(right)]), raw(left) + raw(right)
            if token not in number:
                number[token] = len(self.halves)
                self.halves.append(pair)
                self.ids.append(vocab[left + right])
            self.merged.setdefault(pair, number[token])

        self.number = number
        self.width = [len(t) for t in number]
        self.longest = max(self.width)
        self.shorter = [next((number[t[:n]] for n in range(len(t) - 1, 0, -1) if t[:n] in number), -1) for t in number]
        self.automaton = ahocorasick.Automaton()
        for token, n in number.items():
            self.automaton.add_word(token, n)
        self.automaton.make_automaton()
        self.compatible = functools.lru_cache(1 << 18)(self._compatible)

        self.added = added
        self.added_pattern = regex.compile(
            "(" + "|".join(regex.escape(t) for t in sorted(added, key=len, reverse=True)) + ")"
        ) if added else None
        self.pattern = regex.compile(PATTERN)
        self.remembered: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}

        # The offset table: bytes of id i are blob[offsets[i]:offsets[i + 1]].
        pieces = {self.ids[n]: t.encode("latin-1") for t, n in number.items()} | {i: t.encode() for t, i in added.items()}
        sizes = np.zeros(max(pieces) + 2, np.int64)
        for i, b in pieces.items():
            sizes[i + 1] = len(b)
        self.offsets = np.cumsum(sizes)
        self.blob = np.frombuffer(b"".join(pieces[i] for i in sorted(pieces)), np.uint8)

    def _compatible(self, left: int, right: int) -> bool:
        """Whether the border between two tokens outlives all merges.

        Undoes merges from the latest to the earliest. At each moment two
        tokens touch the border; if they form a token merged before the last
        undone merge, merging would have joined them.
        """
        before = len(self.halves)
        while True:
            if self.merged.get((left, right), before) < before:
                return False
            if left < 256 and right < 256:
                return True
            if left > right:  # the later merge is undone; on the right side an equal token counts as later
                before, left = left, self.halves[left][1]
            else:
                before, right = right + 1, self.halves[right][0]

    def encode_piece(self, piece: str) -> tuple[int, ...]:
        """The ids of one pre-token."""
        text = piece if piece.isascii() else piece.encode().decode("latin-1")
        if text in self.number:
            return (self.ids[self.number[text]],)
        longest, width, shorter, compatible = self.automaton.iter_long, self.width, self.shorter, self.compatible
        # Mostly the longest tokens, one after the other, already go together.
        taken = [token for _, token in longest(text)]
        fits = list(map(compatible, taken, taken[1:]))
        if all(fits):
            return tuple(map(self.ids.__getitem__, taken))
        good = fits.index(False) + 1
        token = shorter[taken[good]]
        del taken[good:]
        at, size = sum(map(width.__getitem__, taken)), len(text)
        dead = set()  # positions from which no compatible rest was found
        while True:
            while token >= 0 and ((taken and not compatible(taken[-1], token)) or at + width[token] in dead):
                token = shorter[token]
            if token >= 0:
                taken.append(token)
                at += width[token]
                if at == size:
                    break
                token = next(longest(text[at : at + self.longest]))[1]  # every byte is a token, so one starts here
            else:
                dead.add(at)
                last = taken.pop()
                at -= width[last]
                token = shorter[last]
        return tuple(map(self.ids.__getitem__, taken))

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a text, as int32."""
        if not text:
            return np.empty(0, np.int32)
        if self.added_pattern is not None and any(t in text for t in self.added):
            parts = self.added_pattern.split(text)
            return np.concatenate([
                np.array([self.added[p]], np.int32) if p in self.added else self._encode_plain(p) for p in parts
            ])
        return self._encode_plain(text)

    def _encode_plain(self, text: str) -> np.ndarray:
        """A pre-token begins at every space outside or at the end of a run of
        white space, so words with their leading space encode alone and most
        of them are known already."""
        if INNER_SPACE.search(text):
            words = self.pattern.findall(text)
        else:
            first, *rest = text.split(" ")
            words = [first, *map(" ".__add__, rest)]
        known, pieces = self.remembered, self.pieces
        for memory in (known, pieces):  # never full for long: common words soon return
            if len(memory) > REMEMBERED:
                memory.clear()
        for word in set(words).difference(known):
            plain = word.isascii() and word.lstrip(" ").isalpha()
            parts = [word] if plain else self.pattern.findall(word)
            for piece in parts:
                if piece not in pieces:
                    pieces[piece] = array("i", self.encode_piece(piece)).tobytes()
            known[word] = pieces[parts[0]] if len(parts) == 1 else b"".join(map(pieces.__getitem__, parts))
        return np.frombuffer(b"".join(map(known.__getitem__, words)), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of a sequence of ids; broken UTF-8 becomes U+FFFD."""
        start = self.offsets[ids]
        size = self.offsets[np.asarray(ids) + 1] - start
        ends = np.cumsum(size)
        where = np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - (ends - size), size)
        return self.blob[where].tobytes().decode("utf-8", "replace")


@functools.lru_cache(2)
def _from_spec(spec: str) -> ByteBpe:
    """One automaton for all tasks that a worker process runs."""
    return ByteBpe(spec)


def encode(df: DataFrame, spec: str, text: str = "text", into: str = "token_ids", decoded: str | None = None) -> DataFrame:
    """Add ``into``, the ids of every ``text``, as array<int>, and with the name
    ``decoded`` also the text decoded from them, in the same pass.

    ``spec`` is the JSON text of a byte-level BPE tokenizer. Columns already
    named so are replaced.
    """
    def values(batch: pa.RecordBatch) -> list[pa.Array]:
        bpe = _from_spec(spec)
        ids = [bpe.encode(t.as_py()) for t in batch.column(text)]
        ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
        lists = pa.ListArray.from_arrays(ends, pa.array(np.concatenate([np.empty(0, np.int32), *ids])))
        return [lists] if decoded is None else [lists, pa.array(map(bpe.decode, ids), pa.string())]

    fields = {into: T.ArrayType(T.IntegerType())} | ({} if decoded is None else {decoded: T.StringType()})
    return add_columns(df, fields, values)


def decode(df: DataFrame, spec: str, ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """Add ``into``, the text of the ids in column ``ids`` (null: empty)."""
    def values(batch: pa.RecordBatch) -> list[pa.Array]:
        bpe = _from_spec(spec)
        lists = (row.values if row.is_valid else None for row in batch.column(ids))
        return [pa.array(["" if x is None else bpe.decode(x.to_numpy(zero_copy_only=False)) for x in lists], pa.string())]

    return add_columns(df, {into: T.StringType()}, values)
