"""Fast, exact encoding of long texts with byte-level tokenizer files.

A text is cut at single spaces, where byte-level vocabularies always start a
new token, and each distinct word is encoded once per Python worker. The ids
are those of one ``encode`` call over the whole text.
"""

from __future__ import annotations

import functools
import json
import os
import re

import numpy as np
import regex
from tokenizers import Tokenizer

# The public split pattern of byte-level BPE files that name none of their own.
BYTE_LEVEL_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                      r"|\s+(?!\S)|\s+")
MAX_CACHED_WORDS = 1_000_000
# Only a space that white space or the end follows can share a token with its neighbours.
_SPACE_RUN = re.compile(r" (?:\s|$)")
# Outside these letters, normal forms and letter case need the library's own rules.
_BEYOND_LATIN = re.compile("[^\x00-ɏ]|İ")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_alphabet() -> dict[int, str]:
    """Byte-level alphabet: printable Latin-1 bytes stand for themselves, the others
    take the characters from U+0100 on, in order."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = (b for b in range(256) if b not in set(own))
    return {b: chr(b) for b in own} | {b: chr(256 + n) for n, b in enumerate(rest)}


class _Words(dict):
    """Encoded words; a missing one is encoded, and kept while there is room."""

    def __init__(self, encode, limit: int):
        super().__init__()
        self._encode, self._limit = encode, limit

    def __missing__(self, word):
        ids = self._encode(word)
        if len(self) < self._limit:
            self[word] = ids
        return ids


class TextEncoder:
    """Encodes texts as little-endian unsigned 32-bit ids, without special tokens added."""

    def __init__(self, path: str, max_cached: int = MAX_CACHED_WORDS):
        self._tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self._model = self._tokenizer.model
        splits = [x for x in spec["pre_tokenizer"].get("pretokenizers", []) if x["type"] == "Split"]
        # Vocabularies with their own pattern drop white space; the others keep it in tokens.
        self.keeps_space = not splits
        self._pattern = regex.compile(splits[0]["pattern"]["Regex"] if splits
                                      else BYTE_LEVEL_PATTERN)
        self._lower = "Lowercase" in json.dumps(spec["normalizer"])
        self._added = [x["content"] for x in spec["added_tokens"]]
        self._alphabet = byte_alphabet()
        self._pieces = _Words(self._encode_piece, max_cached)
        self._words = _Words(self._encode_word, max_cached)
        self._spaced = _Words(lambda w: self._encode_word(" " + w), max_cached)
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        self._id_bytes = [i.to_bytes(4, "little") for i in range(self.vocabulary_size)]

    def token_bytes(self) -> np.ndarray:
        """UTF-8 length of every id's text; token spans are its running sums."""
        out = np.zeros(self.vocabulary_size, np.int64)
        for token, i in self._tokenizer.get_vocab().items():
            out[i] = len(token)
        return out

    def token_starts(self, text: str) -> list[int]:
        """Position in ``text`` of each token's first character, in the order of the ids."""
        return [start for start, _ in self._tokenizer.encode(text, add_special_tokens=False).offsets]

    def encode(self, text: str) -> bytes:
        """Ids of the whole text."""
        if any(x in text for x in self._added):
            return self._whole(text)
        if not self.keeps_space:
            words = text.replace("\n", " ").split(" ")
            return b"".join(map(self._words.__getitem__, words))
        if _SPACE_RUN.search(text):
            words = re.split(r"(?<=\S) (?=\S)", text)
        else:
            words = text.split(" ")
        return self._encode_word(words[0]) + b"".join(map(self._spaced.__getitem__, words[1:]))

    def _whole(self, text: str) -> bytes:
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()

    def _encode_word(self, word: str) -> bytes:
        if _BEYOND_LATIN.search(word):
            return self._whole(word)
        if self._lower:
            word = word.lower()
        return b"".join(map(self._pieces.__getitem__, self._pattern.findall(word)))

    def _encode_piece(self, piece: str) -> bytes:
        symbols = piece.encode().decode("latin-1").translate(self._alphabet)
        return b"".join([self._id_bytes[t.id] for t in self._model.tokenize(symbols)])


@functools.lru_cache(maxsize=4)
def text_encoder(path: str, max_cached: int = MAX_CACHED_WORDS) -> TextEncoder:
    """The worker's encoder for a file; its word cache serves all tasks of the worker."""
    return TextEncoder(path, max_cached)
