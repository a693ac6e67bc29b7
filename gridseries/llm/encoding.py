"""Token ids of whole texts, encoding each word only once per worker.

A tokenizer splits a text into pieces before it applies its merges, and always starts a new
piece at white space.  So a text's ids are those of its words in a row, and words repeat.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import lru_cache

from tokenizers import Tokenizer

# Words, and pieces of unusual words, that a worker remembers at least; at most twice as many.
CACHED_WORDS = 5 << 17
CACHED_PIECES = 1 << 17

# A run of white space that goes on after a space or line end: its pieces depend on the whole run.
_LONG_GAP = re.compile(r"[ \n]\s")
# Signs that may follow letters.  Pieces never span that border, but for an apostrophe's.
_SIGNS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
# These stay single letters when put in lower case and composed.
_LATIN = "".join(filter(str.isalpha, map(chr, range(0x130))))
# Most words: letters, and signs after them.
_USUAL = re.compile(rf"( ?[{_LATIN}]+)([{re.escape(_SIGNS)}]*)")
# White space to Python, but not to tokenizers.
_SEPARATORS = re.compile("[\x1c-\x1f]")


class _Remembered(dict):
    """A dictionary that computes what it lacks, and forgets what was not used for long."""

    def __init__(self, compute: Callable[[str], bytes], size: int):
        super().__init__()
        self._compute, self._size, self._before = compute, size, {}

    def __missing__(self, key: str) -> bytes:
        value = self._before.get(key)
        if value is None:
            value = self._compute(key)
        self[key] = value
        return value

    def trim(self) -> None:
        if len(self) >= self._size:
            self._before = dict(self)
            self.clear()


class Encoder:
    """Encodes texts with a tokenizer file as little-endian unsigned 32-bit ids."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        normalizer, splitter = self._tokenizer.normalizer, self._tokenizer.pre_tokenizer
        self._normalize = normalizer.normalize_str if normalizer else str
        self._split = splitter.pre_tokenize_str
        self._tokenize = self._tokenizer.model.tokenize
        self._ids = [i.to_bytes(4, "little") for i in range(max(self._tokenizer.get_vocab().values()) + 1)]
        special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        # A special token that may stand in usual words makes all words unusual.
        hidden = re.compile(rf" ?[{_LATIN}]*[{re.escape(_SIGNS)}]*")
        self._usual = (re.compile(r"(?!)") if any(map(hidden.fullmatch, special)) else _USUAL).fullmatch
        # Whether spaces count, as part of the following word.
        self._spaces = self._whole("a  b") != self._whole("a b")
        # How the tokenizer writes Latin letters, none of which combine with each other, and
        # the space before a word.
        self._latin = {i: "".join(piece for piece, _ in self._split(self._normalize(chr(i))))
                       for i in map(ord, " " + _LATIN)}
        self._words = _Remembered(self._word, CACHED_WORDS)
        self._pieces = _Remembered(self._piece, CACHED_PIECES)

    def _whole(self, text: str) -> bytes:
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return b"".join(i.to_bytes(4, "little") for i in ids)

    def _piece(self, piece: str) -> bytes:
        return b"".join([self._ids[t.id] for t in self._tokenize(piece)])

    def _word(self, word: str) -> bytes:
        usual = self._usual(word)
        if usual:
            letters, signs = usual.groups()
            return self._words[letters] + self._words[signs] if signs else self._piece(word.translate(self._latin))
        if self._special.search(word):
            return self._whole(word)
        return b"".join([self._pieces[piece] for piece, _ in self._split(self._normalize(word))])

    def encode(self, text: str) -> bytes:
        """The ids of ``text``, four bytes each."""
        if self._spaces:
            if "\0" in text or _LONG_GAP.search(text):
                return self._whole(text)
            words = text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")
        elif _SEPARATORS.search(text):
            return self._whole(text)
        else:
            words = text.split()
        self._words.trim()
        self._pieces.trim()
        return b"".join(map(self._words.__getitem__, words))


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The worker's encoder for a tokenizer file."""
    return Encoder(path)
