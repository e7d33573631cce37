"""Token ids of whole texts, encoded word by word with a cache per worker.

Byte-level BPE never merges across the start of a word, so a text can be cut
before each single space and the ids of the pieces joined.  Words repeat, which
makes a lookup far cheaper than encoding every text in full.
"""

from __future__ import annotations

import os
import re
import sys
from array import array
from itertools import islice

BYTE_BPE = "byte_bpe_50k.json"

# A space may be cut at only if neither neighbour is white space: runs of white
# space are tokenized as a whole.
_UNSAFE = re.compile(r" (?:\s|\Z)")
_SAFE_CUT = re.compile(r"(?<=\S) (?=\S)")

# Letters that every version of the split pattern knows as such.
_LAST_LATIN = "\u024f"
_MARKS = frozenset(".,!?;:")

_MAX_CACHED_CHARS = 48


def _byte_characters() -> dict[int, str]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves and
    number the others from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    return {byte: chr(256 + n) for n, byte in enumerate(others)}


_BYTE_CHARACTERS = _byte_characters()


def tokenizer_file(path: str | None = None) -> str:
    """``path``, or the byte-level BPE in the folder TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], BYTE_BPE)


def load_tokenizer(path: str | None = None):
    """The tokenizer at ``path``, kept single-threaded: Spark already runs one
    task per core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer_file(path))


def is_byte_level(tokenizer) -> bool:
    """Whether texts may be cut before spaces: byte-level split pattern, no
    normalizer and no space added in front."""
    import json

    spec = json.loads(tokenizer.to_str())
    split = spec.get("pre_tokenizer") or {}
    return (spec.get("normalizer") is None and split.get("type") == "ByteLevel"
            and split.get("use_regex", True) and not split.get("add_prefix_space", True))


class WordCache(dict):
    """Maps a word to ``measure`` of its ids, ``space`` being put before it.

    Plain words, closing marks and line ends are token strings of their own, so
    they are looked up one by one; ``starts`` has the words that start a line.
    Words seen first are the frequent ones, so when the cache is full the newer
    half goes."""

    def __init__(self, tokenizer, measure, space: str, starts: WordCache | None = None, limit: int = 500_000, seed=None):
        super().__init__(seed or {})
        self.tokenizer, self.measure, self.space, self.limit = tokenizer, measure, space, limit
        self.starts = self if starts is None else starts
        self.letter_space = space.translate(_BYTE_CHARACTERS)
        self.marks = {mark: self.encoded(mark) for mark in [*_MARKS, "\n"]}

    def encoded(self, text: str):
        return self.measure(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def __missing__(self, word: str):
        if "\n" in word:
            line, _, rest = word.partition("\n")
            if line and rest and not line[-1].isspace() and not rest[0].isspace():
                return self[line] + self.marks["\n"] + self.starts[rest]
        if word[-1:] in self.marks and word[:-1].isalpha() and max(word) <= _LAST_LATIN:
            value = self[word[:-1]] + self.marks[word[-1]]
        elif word.isalpha() and max(word) <= _LAST_LATIN:  # one token string: no need to look for others
            letters = word if word.isascii() else word.encode().decode("latin-1").translate(_BYTE_CHARACTERS)
            value = self.measure([token.id for token in self.tokenizer.model.tokenize(self.letter_space + letters)])
        else:
            value = self.encoded(self.space + word)
        if len(word) <= _MAX_CACHED_CHARS:
            self[word] = value
        return value

    def trim(self) -> None:
        if len(self) > self.limit:
            for word in list(islice(reversed(self), len(self) // 2)):
                del self[word]


class CachedEncoder:
    """Measures of the pieces of a text: joined or summed, they are those of
    the whole text as the tokenizer encodes it, without added special tokens."""

    def __init__(self, path: str | None, measure, seed=None):
        self.tokenizer = load_tokenizer(path)
        self.measure = measure
        self.starts = WordCache(self.tokenizer, measure, "")
        self.words = WordCache(self.tokenizer, measure, " ", self.starts, seed=seed)
        self.cuttable = is_byte_level(self.tokenizer)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]

    def whole(self, text: str):
        return self.measure(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def pieces(self, text: str) -> list:
        if not self.cuttable or any(token in text for token in self.special):
            return [self.whole(text)]
        parts = _SAFE_CUT.split(text) if _UNSAFE.search(text) else text.split(" ")
        if parts[0] == "" and len(parts) > 1:  # the text starts with a space
            return list(map(self.words.__getitem__, parts[1:]))
        return [self.starts[parts[0]], *map(self.words.__getitem__, parts[1:])]

    def trim(self) -> None:
        self.starts.trim()
        self.words.trim()


def id_width(tokenizer) -> int:
    """Bytes that hold any id of the vocabulary: 2 or 4."""
    return 2 if tokenizer.get_vocab_size(with_added_tokens=True) <= 1 << 16 else 4


def _little_endian(values: array) -> bytes:
    if sys.byteorder == "big":
        values.byteswap()
    return values.tobytes()


class IdEncoder(CachedEncoder):
    """Encodes texts to little-endian unsigned ids of ``width`` bytes each."""

    def __init__(self, path: str | None = None):
        self.width = id_width(load_tokenizer(path))
        kind = {2: "H", 4: "I"}[self.width]
        super().__init__(path, lambda ids: _little_endian(array(kind, ids)))

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text``; none for null or empty texts."""
        return b"".join(self.pieces(text)) if text else b""


_ENCODERS: dict[str, IdEncoder] = {}


def worker_encoder(path: str | None) -> IdEncoder:
    """The encoder of this Python worker, kept between its tasks."""
    key = tokenizer_file(path)
    if key not in _ENCODERS:
        _ENCODERS[key] = IdEncoder(path)
    _ENCODERS[key].trim()
    return _ENCODERS[key]
