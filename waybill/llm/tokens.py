"""Exact byte-level BPE encoding of whole texts, with a bounded cache of words.

The tokenizer splits a text into words by a fixed pattern and then merges the
bytes of each word on its own, so a word has the same ids wherever it stands.
Most words of a corpus repeat; keeping the ids of the words met makes the
encoding several times faster than encoding each text in one call, with equal
ids. Texts that contain an added token of the tokenizer, such as an end mark, are
left to the tokenizer itself.
"""

from __future__ import annotations

import json
from array import array
from codecs import charmap_decode
from string import punctuation

import regex
from tokenizers import Tokenizer

#: The split pattern of the byte-level BPE vocabularies.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Entries that one cache may hold before it starts anew (about 80 MB with the older half).
CACHE_ENTRIES = 200_000

#: Id appended to each document.
END_ID = 0


def _byte_symbols() -> str:
    """For each byte the printable character by which a byte-level vocabulary writes it."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    symbols = {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}
    return "".join(symbols[b] for b in range(256))


class _BoundedCache(dict):
    """Values computed on first use. When full, it starts anew but takes back the
    values that are asked for again, so memory stays bounded and frequent keys stay."""

    def __init__(self, compute, entries: int):
        super().__init__()
        self._compute, self._entries, self._older = compute, entries, {}

    def __missing__(self, key):
        value = self._older.get(key) or self._compute(key)
        if len(self) >= self._entries:
            self._older = dict(self)
            self.clear()
        self[key] = value
        return value


class TextEncoder:
    """Encodes texts with a byte-level BPE tokenizer given as the JSON text of its file.

    ``encode(text)`` returns the ids as little-endian unsigned 32-bit bytes,
    equal to those of ``Tokenizer.encode(text, add_special_tokens=False)``.
    """

    def __init__(self, tokenizer_json: str, cache_entries: int = CACHE_ENTRIES):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._model = self._tokenizer.model
        self._added = [token["content"] for token in json.loads(tokenizer_json).get("added_tokens") or []]
        self._symbols = _byte_symbols()
        self._space = self._symbols[32]
        self._split = regex.compile(WORD_PATTERN).findall
        self._chunks = _BoundedCache(self._encode_chunk, cache_entries)
        self._marks = _BoundedCache(self._encode_word, 1000)

    def _encode_word(self, word: str) -> bytes:
        """Ids of one word of the split pattern."""
        if word.isascii() and word.isalpha():
            written = word
        else:
            written = charmap_decode(word.encode("utf-8", "replace"), "strict", self._symbols)[0]
        return array("I", [token.id for token in self._model.tokenize(written)]).tobytes()

    def encode_run(self, text: str) -> bytes:
        """Ids of ``text``, in which added tokens are plain text."""
        return b"".join(map(self._encode_word, self._split(text)))

    def _encode_chunk(self, chunk: str) -> bytes | None:
        """Ids of a space and ``chunk``; None where the text may not be cut there."""
        if chunk.isalpha():
            if chunk.isascii():
                return array("I", [token.id for token in self._model.tokenize(self._space + chunk)]).tobytes()
            return self._encode_word(" " + chunk)
        word = chunk.rstrip(punctuation)
        if word.isalpha():  # punctuation after letters is a word of its own
            return self._chunks[word] + self._marks[chunk[len(word) :]]
        if not chunk or chunk[0].isspace() or chunk[-1].isspace():
            return None
        line, newline, rest = chunk.partition("\n")
        if newline and not line[-1].isspace() and rest.isalpha():  # so is a single line break
            return self._chunks[line] + self._marks[newline] + self._encode_word(rest)
        return self.encode_run(" " + chunk)

    def encode(self, text: str) -> bytes:
        if any(token in text for token in self._added):
            return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        # A single space between two non-blank characters always begins a word,
        # so the text may be cut there. Other blanks are left to the pattern.
        first, *rest = text.split(" ")
        ids = list(map(self._chunks.__getitem__, rest))
        if (rest and (not first or first[-1].isspace())) or None in ids:
            return self.encode_run(text)
        return self.encode_run(first) + b"".join(ids)


_ENCODERS: dict[int, TextEncoder] = {}


def shared_encoder(tokenizer_json: str) -> TextEncoder:
    """One encoder per Python process, so that later tasks find the words cached."""
    key = hash(tokenizer_json)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = TextEncoder(tokenizer_json)
    return _ENCODERS[key]
