"""Encode texts with a byte-level BPE file, and decode ids, by prefixes that words share.

The encoding of a word ends in one token, before which stands the encoding of a
shorter prefix. So the last token of every prefix is all there is to know: new
words are laid in a trie, whose depth-first walk finds the last token at each node
from those above it. What words begin with in common is encoded once, and no word
is merged pair by pair.

Which token ends a prefix follows from the merges: two tokens stand side by side
unless some part at the end of the first would merge with some part at the start
of the second while both are there. Exactly one token that ends the prefix passes.
"""

from __future__ import annotations

import json
import re
import struct
from array import array
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import chain

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A token never crosses from a word into the blanks after it.
WORD_END = re.compile(r"(?= )(?<=\S)")
#: How byte-level files cut words into pieces that are encoded each; the most frequent kind is tried first.
_PIECE = regex.compile(r" ?\p{L}+|'s|'t|'re|'ve|'m|'ll|'d| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: Characters of which every Unicode version in use says the same. Texts with others
#: are left to ``tokenizers`` to cut.
_SETTLED = re.compile("[\x00-\u0557\u0590-\u0887\u0900-\u0c5b\u0d00-\u206f\u3000-\ua7cd\uac00-\uffff\U0001f000-\U0002a6df]*")
#: Long texts are cut into parts of about so many characters.
_PART = 1 << 20
#: Pieces looked up at once: the more, the more of them share a prefix.
_PIECES = 1 << 19
#: Pieces that a worker remembers, about 70 MB; then it starts anew.
_REMEMBERED = 400_000
#: Rows converted before they are sent on.
_ROWS = 1000
#: The rank of a merge that does not exist.
_NEVER = 1 << 62


def _letters() -> dict[str, int]:
    """The byte behind each letter of byte-level vocabularies: printable Latin-1
    characters stand for themselves, letters from U+0100 on for the other bytes."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(256 + i): byte for i, byte in enumerate(others)}


_BYTES = _letters()


def _bytes_of(token: str) -> bytes:
    """What a token of the vocabulary spells; added tokens may hold other letters, which stand for themselves."""
    return bytes(map(_BYTES.__getitem__, token)) if all(x in _BYTES for x in token) else token.encode()


class TokenTrie:
    """Finds the tokens of words by the last tokens of their prefixes."""

    def __init__(self, vocabulary: dict[str, int], merges: Iterable[tuple[str, str]]):
        self._ranks: dict[tuple[int, int], int] = {}
        letters = [token for token in vocabulary if len(token) == 1]
        # For each token the parts that were its start or end while it was merged,
        # and the rank of the merge that ended each.
        self._starts = {vocabulary[x]: ((vocabulary[x], _NEVER),) for x in letters}
        self._ends = dict(self._starts)
        self._width = {vocabulary[x]: 1 for x in letters}
        made = []
        for rank, (left, right) in enumerate(merges):
            a, b, token = vocabulary[left], vocabulary[right], vocabulary[left + right]
            if token in self._width:
                raise ValueError(f"two merges make {left + right!r}")
            self._ranks[a, b] = rank
            self._starts[token] = (*self._starts[a][:-1], (a, rank), (token, _NEVER))
            self._ends[token] = (*self._ends[b][:-1], (b, rank), (token, _NEVER))
            self._width[token] = len(left) + len(right)
            made.append((left + right, token, a, b, rank))
        reached = set(self._width) - {token for _, token, *_ in made}
        self._tokens = ahocorasick.Automaton()
        for letter in letters:
            self._tokens.add_word(letter, (vocabulary[letter], 1))
        for text, token, a, b, rank in made:  # others never come out of an encoding
            if a in reached and b in reached and self._first_merge_across(a, b) == rank:
                reached.add(token)
                self._tokens.add_word(text, (token, len(text)))
        self._tokens.make_automaton()
        self._fits = lru_cache(1 << 17)(self._stay_apart)

    def _first_merge_across(self, a: int, b: int) -> int:
        """The first merge between the end of ``a`` and the start of ``b``. Of equal merges the leftmost goes first."""
        return min((rank for end, until in self._ends[a] for start, before in self._starts[b]
                    if (rank := self._ranks.get((end, start), _NEVER)) < until and rank <= before), default=_NEVER)

    def _stay_apart(self, a: int, b: int) -> bool:
        """Whether nothing merges between the end of ``a`` and the start of ``b``."""
        for end, until in self._ends[a]:
            for start, before in self._starts[b]:
                rank = self._ranks.get((end, start))
                if rank is not None and rank < until and rank <= before:
                    return False
        return True

    def encode(self, words: Iterable[str]) -> Iterator[tuple[str, list[int]]]:
        """Every word and its tokens. In sorted order the words walk their trie depth
        first: ``last`` holds the last token of each prefix on the path to the node."""
        fits, width = self._fits, self._width
        last: list[int] = []
        path = ""
        for word in sorted(words):
            known = 0
            for here, before in zip(word, path):
                if here != before:
                    break
                known += 1
            del last[known:]
            for end, (token, length) in self._tokens.iter(word):  # what ends at each place, longest first
                if end == known and (length > end or fits(last[end - length], token)):
                    last.append(token)
                    known += 1
            path, found, end = word, [], len(word)
            while end:
                found.append(last[end - 1])
                end -= width[found[-1]]
            yield word, found[::-1]


class TextCodec:
    """Encodes texts and decodes ids by a ``tokenizers`` file; remembers the ids of pieces."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        spec = json.loads(tokenizer.to_str())
        if spec["model"]["type"] != "BPE" or (spec["pre_tokenizer"] or {}).get("type") != "ByteLevel" or spec["normalizer"]:
            raise ValueError(f"{path} is no byte-level BPE")
        self._pre_tokenizer = tokenizer.pre_tokenizer
        # A character of the trie is a byte.
        self._trie = TokenTrie({_bytes_of(text).decode("latin-1"): i for text, i in spec["model"]["vocab"].items()},
                               [[_bytes_of(part).decode("latin-1") for part in merge] for merge in spec["model"]["merges"]])
        added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self._marks = re.compile(f"({'|'.join(map(re.escape, sorted(added, key=len, reverse=True)))})" if added else "(?!)")
        #: Added tokens stand in tuples among the pieces, apart from pieces that read the same.
        self._mark_ids = {(text,): struct.pack("<I", number) for text, number in added.items()}
        names = {number: text for text, number in (spec["model"]["vocab"] | added).items()}
        #: The bytes of every id.
        self.spelling = {number: _bytes_of(text) for number, text in names.items()}
        self._ids: dict[str | tuple[str], bytes] = dict(self._mark_ids)

    def _pieces(self, text: str) -> list[str]:
        return _PIECE.findall(text) if _SETTLED.fullmatch(text) else [text[s:e] for _, (s, e) in self._pre_tokenizer.pre_tokenize_str(text)]

    def _learn(self, pieces: set[str | tuple[str]]) -> None:
        """Encode the pieces not met before, all in one trie."""
        if len(self._ids) > _REMEMBERED:
            self._ids = dict(self._mark_ids)
        spelled = {piece.encode().decode("latin-1"): piece for piece in pieces if piece not in self._ids}
        for word, ids in self._trie.encode(spelled):
            self._ids[spelled[word]] = array("I", ids).tobytes()

    def encode(self, texts: list[str | None], marks: bool = True) -> list[bytes]:
        """The ids of each text (None: empty) as little-endian 32-bit integers. With
        ``marks`` the strings of added tokens, like an end mark, are one id each."""
        found: list[list[bytes]] = [[] for _ in texts]
        parts = ((i, [(part,)] if k % 2 else self._pieces(some)) for i, text in enumerate(texts)
                 for k, part in enumerate(self._marks.split(text or "") if marks else [text or ""])
                 for some in ([part] if k % 2 else parts_of(part)))
        for some in _at_once(parts):
            self._learn(set(chain.from_iterable(pieces for _, pieces in some)))
            for i, pieces in some:
                found[i].append(b"".join(map(self._ids.__getitem__, pieces)))
        return [b"".join(ids) for ids in found]

    def decode(self, encoded: list[bytes | None]) -> list[str]:
        """The text of each row of ids; bytes that are no UTF-8 become U+FFFD, ids without a token nothing."""
        return [b"".join([self.spelling.get(i, b"") for i in array("I", ids or b"")]).decode("utf-8", "replace") for ids in encoded]


def parts_of(text: str) -> Iterator[str]:
    """``text`` in parts of about ``_PART`` characters, cut where a word ends."""
    start = 0
    while start < len(text):
        cut = WORD_END.search(text, start + _PART)
        end = cut.start() if cut else len(text)
        yield text[start:end]
        start = end


def _at_once(parts: Iterable[tuple[int, list]]) -> Iterator[list[tuple[int, list]]]:
    """The parts in lists of ``_PIECES`` pieces or little more."""
    some, held = [], 0
    for part in parts:
        some.append(part)
        held += len(part[1])
        if held > _PIECES:
            yield some
            some, held = [], 0
    yield some


@lru_cache(maxsize=2)
def text_codec(path: str) -> TextCodec:
    """The worker's codec for a tokenizer file; its pieces serve later tasks too."""
    return TextCodec(path)


def _mapped(table: DataFrame, tokenizer: str, column: str, result: str, kind: pa.DataType, method: str) -> DataFrame:
    """The table with ``result``, which the codec's ``method`` makes of ``column``."""
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = getattr(text_codec(tokenizer), method)
        for part in batches:
            for at in range(0, part.num_rows, _ROWS):
                some = part.slice(at, _ROWS)
                yield some.append_column(result, pa.array(apply(some[column].to_pylist()), kind))

    schema = ", ".join(f"{name} {kind}" for name, kind in [*table.dtypes, (result, str(kind))])
    return table.mapInArrow(convert, schema)


def encode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian 32-bit integers) of every row.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null or
    empty text has no ids; repeated rows are encoded each. ``tokenizer`` is a
    byte-level BPE file that every executor can open.
    """
    return _mapped(docs.select(F.col("doc_id").cast("long"), "text"), tokenizer, "text", "ids", pa.binary(), "encode").drop("text")


def decode(encoded: DataFrame, tokenizer: str, keep: Sequence[str] = ()) -> DataFrame:
    """``doc_id`` and ``text`` of every row of ``doc_id`` and ``ids``, with the columns
    ``keep``. Null ids give an empty text."""
    return _mapped(encoded.select("doc_id", "ids"), tokenizer, "ids", "text", pa.string(), "decode").select("doc_id", "text", *keep)
