"""Find benchmark items in training documents, changed words notwithstanding.

Spaced seeds: a mask of ``1`` and ``0`` slides over the words, and only those under
a ``1`` are hashed, so a hit survives any change under a ``0``. Every seed that
document and item share puts the two on one diagonal, along which all words of
the item are then compared. What matches there in dense stretches counts, and the
diagonals of a document and item add up: a quoted part is found, and so is a copy
with words inserted or left out. Items shorter than a mask are found word for word,
by one hash of all their words.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from math import ceil
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigscope.llm.tables import let, staged

#: Masks of one length; together they meet most patterns of changed words.
MASKS = ("1101001101", "1010110011", "1100101011")
#: Share of an item's words that must stand in the document,
MIN_SHARE = 0.5
#: or so many of them, whatever share of the item they are.
MIN_WORDS = 13
#: In a stretch, so many of any ``len(MASKS[0])`` words in a row match.
_DENSE = 7
#: Seeds of the benchmark that are broadcast at once (about 100 MB); a larger
#: benchmark is searched in several blocks of items.
MAX_SEEDS = 1_000_000


def word_hashes(text: Column) -> Column:
    """A hash for each run of letters or digits, in lower case; none for null."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")
    return F.transform(words, lambda w: F.xxhash64(w))


def _whole(hashes: Column, length: int, at: Column | int = 0) -> Column:
    """The hash of ``length`` words in a row."""
    return F.xxhash64(F.lit(-length), *[F.get(hashes, at + F.lit(i)) for i in range(length)])


def seeds(hashes: Column, lengths: Sequence[int] = ()) -> Column:
    """The hashes of all masks and of so many words in a row as ``lengths`` say, at
    place 0, then at place 1, and so on; none for texts shorter than all of these."""
    masks = [[i for i, bit in enumerate(mask) if bit == "1"] for mask in MASKS]
    last = F.size(hashes) - min([len(MASKS[0]), *lengths])
    at = F.transform(F.sequence(F.lit(0), last), lambda p: F.array(
        *[F.xxhash64(F.lit(k), *[F.get(hashes, p + i) for i in places]) for k, places in enumerate(masks)],
        *[_whole(hashes, length, p) for length in lengths]))
    return F.when(last >= 0, F.flatten(at))


def _item_seeds(hashes: Column, lengths: Sequence[int]) -> Column:
    """As ``seeds``, but a single one for an item shorter than a mask."""
    return F.coalesce(seeds(hashes), *[F.when(F.size(hashes) == n, F.array(_whole(hashes, n))) for n in lengths])


def _seeded(table: DataFrame, key: str, found: Callable[[Column], Column], at_each: int) -> DataFrame:
    """A row for each seed of ``found``, which gives ``at_each`` of them at each
    place: ``key``, the number of words as ``<key>_words``, and the seed's place."""
    both = let(word_hashes(F.col("text")), lambda h: F.struct(F.size(h).alias("words"), found(h).alias("seeds")))
    # The outer form: the other makes Spark compute all seeds once more to skip empty ones.
    return (table.select(key, both.alias("_both")).select(key, F.col("_both.words").alias(f"{key}_words"), F.posexplode_outer("_both.seeds").alias("_n", "seed"))
            .select(key, f"{key}_words", "seed", F.floor(F.col("_n") / at_each).cast("int").alias(f"{key}_at")))


def _compared(docs: DataFrame, benchmark: DataFrame, diagonals: DataFrame) -> DataFrame:
    """For each diagonal the ``places`` of the item's words that stand on it in the document.

    A document's words are hashed once, and each diagonal takes only the words beside its item.
    """
    def beside(words: Column) -> Column:
        return F.transform("_diagonals", lambda d: F.struct(
            d["item_id"].alias("item_id"), d["start"].alias("start"), d["item_words"].alias("item_words"),
            F.slice(words, F.greatest(d["start"], F.lit(0)) + 1, d["item_words"] + F.least(d["start"], F.lit(0))).alias("_part")))

    per_document = diagonals.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_list(F.struct("item_id", "start", "item_words")).alias("_diagonals"))
    parts = docs.select("doc_id", "text").join(per_document, F.col("doc_id").eqNullSafe(F.col("_id"))).select(
        "doc_id", F.inline(let(word_hashes(F.col("text")), beside)))
    items = benchmark.select("item_id", word_hashes(F.col("text")).alias("_item")).distinct()
    before = -F.least("start", F.lit(0))
    same = F.filter(F.sequence(before, before + F.size("_part") - 1), lambda i: F.get("_item", i) == F.get("_part", i - before))
    return parts.where(F.size("_part") > 0).join(items, "item_id").select("doc_id", "item_id", "start", same.alias("places"), "item_words")


def _in_stretches(places: Column) -> Column:
    """Those of the sorted ``places`` that lie in a dense stretch."""
    def dense(place: Column, k: Column) -> Column:
        return reduce(or_, [F.coalesce(F.get(places, k + last) - F.get(places, k + last - _DENSE + 1) < len(MASKS[0]), F.lit(False))
                            for last in range(_DENSE)])

    return F.filter(places, dense)


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_share: float = MIN_SHARE, max_seeds: int = MAX_SEEDS) -> DataFrame:
    """One row per document and benchmark item found in it.

    Returns ``doc_id``, ``item_id``, ``start`` (the item's first word, counted in
    the document's words; below 0 if its beginning is cut off; of several parts, by
    the longest), ``matched`` (words of the item found) and ``item_words``. ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs
    ``item_id`` and ``text``. Items of fewer than ten words must stand there word
    for word. Null texts are never found; repeated rows count once.
    """
    length = F.size(word_hashes(F.col("text")))
    short = benchmark.select(length.alias("n")).where((F.col("n") > 0) & (F.col("n") < len(MASKS[0]))).distinct()
    lengths = sorted(row.n for row in short.collect())
    items = _seeded(benchmark.select("item_id", "text").distinct(), "item_id", lambda h: _item_seeds(h, lengths), len(MASKS))
    # A seed that an item repeats, like a row of zeros, counts at its first place alone.
    items = items.groupBy("item_id", F.col("item_id_words").alias("item_words"), "seed").agg(F.min("item_id_at").alias("item_id_at"))
    blocks = max(1, ceil(items.count() / max_seeds))
    documents = _seeded(docs, "doc_id", lambda h: seeds(h, lengths), len(MASKS) + len(lengths))
    hits = [documents.join(F.broadcast(items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)), "seed") for block in range(blocks)]
    # Seeds on one diagonal are one row before any words are compared.
    diagonals = staged(reduce(DataFrame.unionByName, hits).select(
        "doc_id", "item_id", "item_words", (F.col("doc_id_at") - F.col("item_id_at")).alias("start")).distinct(), "diagonals")
    found = _compared(docs, benchmark, diagonals)
    enough = F.when(F.col("item_words") < len(MASKS[0]), F.col("item_words")).otherwise(min_share * F.col("item_words"))
    diagonals = (found.groupBy("doc_id", "item_id", "start").agg(F.first("places").alias("places"), F.first("item_words").alias("item_words"))
                 .withColumn("places", F.when(F.size("places") >= enough, F.col("places")).otherwise(_in_stretches(F.col("places")))))
    return (diagonals.groupBy("doc_id", "item_id").agg(
                F.max(F.struct(F.size("places").alias("longest"), "start", "item_words")).alias("best"),
                F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("matched"))
            .select("doc_id", "item_id", "best.start", "matched", "best.item_words")
            .where((F.col("matched") >= enough) | (F.col("matched") >= MIN_WORDS)))
