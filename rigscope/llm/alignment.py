"""Align the tokens of two tokenizers, A and B, over the same texts.

Both cut a text's bytes into tokens, so their token ends are two sorted lists, and
merging them shows which tokens overlap. A long text is merged in pieces of equal
work: the diagonals of the merge grid mark every ``PIECE_ENDS``-th end, a binary search
finds how many of the ends before a diagonal are A's, and each piece is then merged by
itself, on any executor. Groups of tokens that a piece leaves open at its last
byte are stitched to the start of the next piece.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce
from itertools import chain
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rigscope.llm.prefix_encoding import WORD_END, text_codec
from rigscope.llm.tables import batch, staged

#: Token ends merged in one piece.
PIECE_ENDS = 1 << 15
#: Id pairs whose counts are broadcast at once (34 MB); more are looked up in several passes.
MAX_PAIRS = 1 << 21
#: Ends merged by one call, and texts encoded by one.
_ENDS_AT_ONCE = 1 << 18
_TEXTS_AT_ONCE = 500
_REMEMBERED = 200_000
_PIECES = "row long, doc_id long, piece int, pieces int, a binary, b binary, a_before int, b_before int, size long"
_SUMS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
_RESULT = "row long, doc_id long, piece int, open boolean, groups string, " + ", ".join(f"{name} long" for name in _SUMS)


class PieceCodec:
    """Encodes texts by a ``sentencepiece`` file; remembers words."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self._model = SentencePieceProcessor(model_file=path)
        pieces = {i: self._model.id_to_piece(i) for i in range(self._model.get_piece_size())}
        if any(re.search("[^▁]▁", piece) for piece in pieces.values()):
            raise ValueError(f"{path} has tokens that cross from a word into the blanks after it")
        #: The bytes of every id.
        self.spelling = {i: bytes([int(piece[3:5], 16)]) if self._model.is_byte(i) else piece.replace("▁", " ").encode() for i, piece in pieces.items()}
        self._lead = self._model.encode("a")
        self._words: dict[str, bytes | None] = {}

    def encode(self, texts: list[str]) -> list[bytes | None]:
        """The ids of each text, which starts with a blank, as little-endian 32-bit
        integers; None if they spell another text."""
        cut = [WORD_END.split(text) for text in texts]
        if len(self._words) > _REMEMBERED:
            self._words.clear()
        new = list(set(chain.from_iterable(cut)).difference(self._words))
        # A letter before the word keeps the model from adding a blank.
        for word, ids in zip(new, self._model.encode([f"a{word}" for word in new], num_threads=1)):
            ids = ids[len(self._lead):]
            same = b"".join(map(self.spelling.__getitem__, ids)) == word.encode()
            self._words[word] = array("I", ids).tobytes() if same else None
        found = [list(map(self._words.__getitem__, words)) for words in cut]
        return [None if None in ids else b"".join(ids) for ids in found]


class _Pair:
    """Both tokenizers of a worker, and how long and how written each id is."""

    def __init__(self, a: str, b: str):
        self.a, self.b = text_codec(a), PieceCodec(b)
        self.sizes = [np.array([len(x.spelling.get(i, b"")) for i in range(max(x.spelling) + 1)]) for x in (self.a, self.b)]
        #: Ids fit two bytes each in most vocabularies.
        self.kind = "<u2" if max(map(len, self.sizes)) <= 1 << 16 else "<u4"
        # Each id with a comma, with the sign that ends its part of a group, and with both, where the
        # next piece goes on with the group. The last of each row is a token that ends there: it has no name yet.
        self.names = [np.array([[f"{i}{sign}" for i in range(len(x))] + [sign.lstrip(",")] for sign in (",", end, f",{end}")], object)
                      for x, end in zip(self.sizes, "|;")]

    def encode(self, texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids of A and B for each text with a blank before it; none where the text is
        null or empty, or B's tokens do not spell it."""
        spaced = [f" {text}" for text in texts if text]
        both = zip(self.a.encode(spaced, marks=False), self.b.encode(spaced))
        for text in texts:
            a, b = next(both) if text else (b"", b"")
            yield np.frombuffer(a if b else b"", "<u4"), np.frombuffer(b or b"", "<u4")


@lru_cache(maxsize=1)
def _pair(a: str, b: str) -> _Pair:
    return _Pair(a, b)


def merge_path(a: np.ndarray, b: np.ndarray, diagonals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many of the first ``diagonals`` ends in the merge of ``a`` and ``b`` come from each.

    Equal ends stay together, so a cut may lie one end behind its diagonal.
    """
    low, high = np.maximum(0, diagonals - len(b)), np.minimum(diagonals, len(a))
    while (low < high).any():
        middle = (low + high) // 2
        more = (low < high) & (a[np.minimum(middle, len(a) - 1)] <= b[np.clip(diagonals - middle - 1, 0, len(b) - 1)])
        low, high = np.where(more, middle + 1, low), np.where(more, high, middle)
    from_b = diagonals - low
    tied = (low > 0) & (from_b < len(b)) & (a[low - 1] == b[np.minimum(from_b, len(b) - 1)])
    return low, from_b + tied


def _cut(a: np.ndarray, b: np.ndarray, a_ends: np.ndarray, b_ends: np.ndarray, piece_ends: int) -> Iterator[tuple]:
    """The tokens of each piece, the bytes of its first tokens that lie before it, and its size."""
    from_a, from_b = merge_path(a_ends, b_ends, np.arange(piece_ends, len(a) + len(b), piece_ends))
    ends = np.maximum(np.where(from_a > 0, a_ends[from_a - 1], 0), np.where(from_b > 0, b_ends[from_b - 1], 0))
    ends = np.unique([*ends, a_ends[-1]]).tolist()
    for start, end in zip([0, *ends], ends):
        sides = []
        for ids, stops in ((a, a_ends), (b, b_ends)):
            first, last = np.searchsorted(stops, start, "right"), np.searchsorted(stops, end)
            sides.append((ids[first:last + 1], start - (stops[first - 1] if first else 0)))
        (a_ids, a_before), (b_ids, b_before) = sides
        yield a_ids, b_ids, int(a_before), int(b_before), end - start


def _encoded(docs: DataFrame, a: str, b: str, piece_ends: int) -> DataFrame:
    """The tokens of all texts in pieces, a row each."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _pair(a, b)
        for part in batches:
            for at in range(0, part.num_rows, _TEXTS_AT_ONCE):
                some, rows = part.slice(at, _TEXTS_AT_ONCE), []
                for row, doc_id, (x, y) in zip(some["row"].to_pylist(), some["doc_id"].to_pylist(), pair.encode(some["text"].to_pylist())):
                    x_ends, y_ends = pair.sizes[0][x].cumsum(), pair.sizes[1][y].cumsum()
                    pieces = list(_cut(x, y, x_ends, y_ends, piece_ends)) if len(x) + len(y) > piece_ends else [(x, y, 0, 0, int(x_ends[-1]) if len(x) else 0)]
                    rows += [(row, doc_id, k, len(pieces), x.astype(pair.kind).tobytes(), y.astype(pair.kind).tobytes(), *rest)
                             for k, (x, y, *rest) in enumerate(pieces)]
                yield batch(_PIECES, rows)

    return docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text").mapInArrow(encode, _PIECES)


class _Merged:
    """The merged token ends of several pieces, laid one behind the other."""

    def __init__(self, pair: _Pair, part: pa.RecordBatch):
        sizes = part["size"].to_numpy()
        behind = sizes.cumsum()
        self.ids, self.ends, self.open, self.firsts = [], [], [], []
        for side, lengths in zip("ab", pair.sizes):
            ids = [np.frombuffer(x, pair.kind) for x in part[side].to_pylist()]
            counts = np.array([len(x) for x in ids])
            firsts = counts.cumsum() - counts
            ids = np.concatenate(ids).astype(np.int64)
            piece = np.repeat(np.arange(len(counts)), counts)
            length = lengths[ids]
            length[firsts[counts > 0]] -= part[f"{side}_before"].to_numpy()[counts > 0]
            total = np.concatenate([[0], length.cumsum()])
            ends = total[1:] - total[firsts][piece] + (behind - sizes)[piece]
            self.ids.append(ids)
            self.open.append(ends > behind[piece])  # the last token of a piece may end behind it
            self.ends.append(np.minimum(ends, behind[piece]))
            self.firsts.append(np.append(firsts, len(ids)))
        a_ends, b_ends = self.ends
        #: The B token in which each A token ends, the A token in which each B token ends, and whether both end there.
        self.b_at, self.a_at = np.searchsorted(b_ends, a_ends), np.searchsorted(a_ends, b_ends)
        self.a_closes, self.b_closes = b_ends[self.b_at] == a_ends, a_ends[self.a_at] == b_ends
        #: Whether the group of each token ends with it, or is left open.
        self.ended = [~(self.open[0] | self.open[1][self.b_at]), ~(self.open[1] | self.open[0][self.a_at])]
        (a, b), width = self.ids, len(pair.sizes[0])
        #: An overlap ends with each A token, and with each B token that ends alone.
        self.links = np.concatenate([b[self.b_at] * width + a, np.where(self.b_closes, -1, b * width + a[self.a_at])])

    def per_piece(self, a: np.ndarray, b: np.ndarray | None = None) -> np.ndarray:
        """Sums, for each piece, of a value for each A token and one for each B token."""
        sums = 0
        for values, firsts in zip((a, b), self.firsts):
            if values is not None:
                total = np.concatenate([[0], values.cumsum()])
                sums = sums + total[firsts[1:]] - total[firsts[:-1]]
        return sums

    def groups(self, names: list[np.ndarray]) -> list[str]:
        """The groups of each piece, like ``1,2|7;3|8``."""
        last_a, last_b = np.flatnonzero(self.a_closes), np.flatnonzero(self.b_closes)
        parts = np.empty(len(self.ids[0]) + len(self.ids[1]), object)
        for k, (closes, other) in enumerate([(self.a_closes, np.append(0, last_b + 1)), (self.b_closes, last_a + 1)]):
            at = np.arange(len(closes)) + other[closes.cumsum() - closes]
            parts[at] = names[k][np.where(closes, 2 - self.ended[k], 0), np.where(self.open[k], -1, self.ids[k])]
        parts, bounds = parts.tolist(), (self.firsts[0] + self.firsts[1]).tolist()
        return ["".join(parts[s:e])[:-1] for s, e in zip(bounds, bounds[1:])]


def _merged(pair: _Pair, batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, _Merged]]:
    """The merged ends of about ``_ENDS_AT_ONCE`` tokens at a time."""
    for part in batches:
        ends = np.array([len(a) + len(b) for a, b in zip(part["a"].to_pylist(), part["b"].to_pylist())]).cumsum() // (_ENDS_AT_ONCE * np.dtype(pair.kind).itemsize)
        cuts = [0, *(np.flatnonzero(np.diff(ends)) + 1).tolist(), part.num_rows]
        for s, e in zip(cuts, cuts[1:]):
            if e > s:
                some = part.slice(s, e - s)
                yield some, _Merged(pair, some) if any(map(len, some["a"].to_pylist())) else None


def _summed(found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, at = np.unique(np.concatenate([k for k, _ in found]), return_inverse=True)
    return keys, np.bincount(at, np.concatenate([n for _, n in found]), len(keys)).astype(np.int64)


def count_links(pieces: DataFrame, a: str, b: str) -> DataFrame:
    """``link`` (B's id times A's vocabulary size, plus A's id), its number ``n`` in all texts, and whether it is ``best`` of its B id."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for _, merged in _merged(_pair(a, b), batches):
            if merged:
                found.append(np.unique(merged.links[merged.links >= 0], return_counts=True))
                if sum(len(k) for k, _ in found) > MAX_PAIRS // 2:
                    found = [_summed(found)]
                    if len(found[0][0]) > MAX_PAIRS // 4:
                        yield pa.RecordBatch.from_arrays([pa.array(x) for x in found.pop()], ["link", "n"])
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in _summed(found)], ["link", "n"])

    width = len(_pair(a, b).sizes[0])
    # A B id has at most as many rows as A has ids.
    of_b = Window.partitionBy(F.floor(F.col("link") / width))
    return (pieces.select("a", "b", "a_before", "b_before", "size").mapInArrow(count, "link long, n long").groupBy("link").agg(F.sum("n").alias("n"))
            .select("link", "n", (F.col("n") == F.max("n").over(of_b)).alias("best")))


def _described(pieces: DataFrame, a: str, b: str, counts: DataFrame, with_groups: bool) -> DataFrame:
    """Sums and groups of each piece. ``counts`` has at most about ``MAX_PAIRS`` rows; links it lacks add nothing to ``n_best`` and ``count_sum``."""
    known = counts.toArrow().sort_by("link")
    table = pieces.sparkSession.sparkContext.broadcast([known[name].to_numpy() for name in ("link", "n", "best")])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _pair(a, b)
        links, n, best = table.value
        for part, merged in _merged(pair, batches):
            sums, groups, is_open = np.zeros((len(_SUMS), part.num_rows), np.int64), [""] * part.num_rows, [False] * part.num_rows
            if merged:
                order = merged.links.argsort()
                at = np.empty(len(order), np.int64)
                at[order] = np.minimum(np.searchsorted(links, merged.links[order]), len(links) - 1)
                hit, split = links[at] == merged.links, len(merged.ids[0])
                for k, values in ((4, hit & best[at]), (5, hit * n[at])):
                    sums[k] = merged.per_piece(values[:split], values[split:])
                if with_groups:
                    ended, b_ended = ~merged.open[0], ~merged.open[1]
                    sums[0], sums[1] = merged.per_piece(ended), merged.per_piece(ended & False, b_ended)
                    sums[2] = merged.per_piece(merged.a_closes & merged.ended[0])
                    sums[3] = merged.per_piece(ended | True, ~merged.b_closes)
                    groups = merged.groups(pair.names)
                    is_open = (merged.per_piece(~ended, ~b_ended) > 0).tolist()
            yield pa.RecordBatch.from_arrays(
                [part["row"], part["doc_id"], part["piece"], pa.array(is_open), pa.array(groups if with_groups else [None] * part.num_rows, pa.string()),
                 *map(pa.array, sums)], ["row", "doc_id", "piece", "open", "groups", *_SUMS])

    return pieces.mapInArrow(describe, _RESULT)


def _stitched(pieces: DataFrame) -> DataFrame:
    """One row per text: sums added up, and groups joined that a piece left open. A task reads a text's pieces in order and holds one text."""
    def stitch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row, doc_id, groups, was_open, sums = None, None, [], False, np.zeros(len(_SUMS), np.int64)

        def whole() -> pa.RecordBatch:
            return batch(_RESULT, [(row, doc_id, 0, False, ";".join(groups), *sums.tolist())] if row is not None else [])

        for part in batches:
            for piece in part.to_pylist():
                if piece["row"] != row:
                    yield whole()
                    row, doc_id, groups, was_open, sums = piece["row"], piece["doc_id"], [], False, np.zeros(len(_SUMS), np.int64)
                sums = sums + [piece[name] for name in _SUMS]
                if piece["groups"] is not None:
                    found = piece["groups"]
                    if was_open:
                        head, sign, found = found.partition(";")
                        groups[-1] = "|".join(x + y for x, y in zip(groups[-1].split("|"), head.split("|")))
                    if found or not was_open:
                        done, sign, last = found.rpartition(";")
                        groups += [done, last] if sign else [last]
                    was_open = piece["open"]
        yield whole()

    return pieces.repartition("row").sortWithinPartitions("row", "piece").mapInArrow(stitch, _RESULT)


def align(docs: DataFrame, a: str, b: str, piece_ends: int = PIECE_ENDS, max_pairs: int = MAX_PAIRS) -> DataFrame:
    """How the tokens of A and B overlap in each text, and how usual their links are.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. ``a`` is a
    byte-level BPE file, ``b`` a ``sentencepiece`` file, both on every executor. Texts are
    encoded with a blank before them and without special tokens. Returns for every row:

    - ``doc_id``; ``n_a`` and ``n_b``, its tokens;
    - ``groups``, the smallest runs of tokens with the same bytes on both sides, as
      text: ``1,2|7;3|8`` says that A's tokens 1 and 2 are B's 7, and 3 is 8; ``n_groups``;
    - ``n_links``, pairs of tokens that share bytes; ``count_sum``, how often the ids of each
      are linked in all texts, added up; ``n_best``, links whose B id is linked with no A id more often.

    Null and empty texts, and those that B's tokens do not spell, have no tokens. Repeated rows are aligned and counted each.
    """
    pieces = staged(_encoded(docs, a, b, piece_ends), "pieces")
    counts = staged(count_links(pieces, a, b), "links")
    passes = max(1, ceil(counts.count() / max_pairs))

    def described(some: DataFrame) -> DataFrame:
        return reduce(DataFrame.unionByName, [
            _described(some, a, b, counts.where(F.pmod(F.xxhash64("link"), F.lit(passes)) == k), k == 0) for k in range(passes)])

    if passes == 1:
        found = described(pieces.where("pieces = 1")).unionByName(_stitched(described(pieces.where("pieces > 1"))))
    else:
        found = _stitched(described(pieces))
    return found.select("doc_id", *_SUMS, "groups")
