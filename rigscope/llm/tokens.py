"""Token ids of whole texts by a Hugging Face ``tokenizers`` file.

Natural text repeats its words, so ids are looked up word by word and only new
words reach the tokenizer. Cutting a text before a single space that a
non-space follows never changes its ids: both pre-tokenizers in use split there.
They also split between a letter or digit and punctuation, and around a single
line end, so a known word with new punctuation is not encoded again. A word of
plain letters is never split, so it goes straight to the tokenizer's model.
Strings of the tokenizer's added tokens, like an end mark, are one id each: texts
are cut there first.
"""

from __future__ import annotations

import os
import re
import struct
from functools import lru_cache
from itertools import chain

#: Closes every document.
END_ID = 1
_WORD = re.compile(r"(?= \S)")
#: ASCII neighbours only: others could be composed into one character across the cut.
_PART = re.compile(r"(?<=[A-Za-z0-9])(?=[!-/:-@\[-`{-~])|(?<=[!-~])(?=\n)|(?<=[!-~]\n)(?=\S)")
#: Letters that normalisation changes one by one, if at all.
_PLAIN = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
#: Words and parts that a worker remembers, about 90 MB; then it starts anew.
_REMEMBERED = 400_000


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class _WordIds(dict):
    """The ids of every word asked for, as little-endian 32-bit bytes."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self._tokenizer = Tokenizer.from_file(path)
        self.added = {token.content: number for number, token in self._tokenizer.get_added_tokens_decoder().items()}
        self._model = self._tokenizer.model
        self._spelling = {code: self._spell(chr(code)) for code in range(256) if _PLAIN.fullmatch(chr(code)) or code == ord(" ")}

    def _spell(self, character: str) -> str:
        """The character as the model's vocabulary writes it."""
        normalizer = self._tokenizer.normalizer
        plain = normalizer.normalize_str(character) if normalizer else character
        return "".join(piece for piece, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(plain))

    def __missing__(self, word: str) -> bytes:
        if word in self.added:
            ids = _packed([self.added[word]])
        elif _PLAIN.fullmatch(word):
            ids = _packed([token.id for token in self._model.tokenize(word.translate(self._spelling))])
        elif len(parts := _PART.split(word)) > 1:
            ids = b"".join(map(self.__getitem__, parts))
        else:
            ids = _packed(self._tokenizer.encode(word, add_special_tokens=False).ids)
        self[word] = ids
        return ids


class TextEncoder:
    """Encodes texts; remembers the ids of words."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs the tasks
        self._ids = _WordIds(path)
        longest_first = sorted(self._ids.added, key=len, reverse=True)
        self._added = re.compile(f"({'|'.join(map(re.escape, longest_first))})" if longest_first else "(?!)")

    def encode(self, text: str | None) -> bytes:
        """Ids of ``text`` (None: empty) and the end id, 4 bytes each."""
        if len(self._ids) > _REMEMBERED:
            self._ids.clear()
        # Every second part is an added token.
        parts = [[part] if i % 2 else _WORD.split(part) for i, part in enumerate(self._added.split(text or ""))]
        return b"".join([*map(self._ids.__getitem__, chain.from_iterable(parts)), _packed([END_ID])])


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The worker's encoder for a tokenizer file; its words serve later tasks too."""
    return TextEncoder(path)


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
