"""Group near-duplicate documents by MinHash, with every link confirmed exactly.

1. Texts with the same set of word shingles are one copy from here on.
2. Fast similarity sketching (Dahlgaard, Knudsen and Thorup) gives each copy
   ``COORDINATES`` minima: in every round each shingle falls into one bin, and the
   first rounds already fill nearly all of them; late rounds aim at each bin in
   turn, so none stays empty.
3. Copies that agree on a whole band of minima meet in a bucket. There their
   sketches are compared, and a spanning forest of the likeliest links is confirmed on
   the full sets, which joins a group of any size by few pairs.
4. The forest as it was before confirmation tells which copies are likely to belong
   together. Where they fell into several components, the sets of the smaller ones
   are compared with all others, so that no link between components is lost.

A pair of similarity 0.75 misses all ``BANDS`` bands once in four million times.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigscope.llm.tables import batch, staged

SHINGLE_WORDS = 5
SIMILARITY = 0.75
BANDS = 40
ROWS = 4
COORDINATES = BANDS * ROWS
#: Sketches estimate a similarity with a standard error of 0.034: pairs five
#: errors below the threshold are not confirmed.
_LIKELY = SIMILARITY - 5 * (SIMILARITY * (1 - SIMILARITY) / COORDINATES) ** 0.5
#: Members of a bucket that are compared in one go; larger buckets are split.
_BLOCK = 512
_PROFILE = "doc_id long, n_shingles long, copy binary, bands array<long>, sketch binary"
_SET = "doc_id long, shingles array<long>, sketch binary"


def _mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every bit (the finisher of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_PLACES = _mixed(np.arange(1, SHINGLE_WORDS + 1, dtype=np.uint64)) | np.uint64(1)
_ROUNDS = _mixed(np.arange(1, 2 * COORDINATES + 1, dtype=np.uint64))


def shingles(text: str | None) -> np.ndarray:
    """Sorted hashes of the distinct shingles; a shorter text is one shingle.

    Words are split at ASCII blanks, and only A to Z are lower-cased.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = pd.util.hash_array(np.array(words, dtype=object), categorize=False)
    width = min(len(words), SHINGLE_WORDS)
    total = sum(hashes[i:len(hashes) - width + 1 + i] * _PLACES[i] for i in range(width))
    return np.unique(_mixed(total + np.uint64(width)))


def sketch(hashes: np.ndarray) -> np.ndarray:
    """The minimum of every coordinate; ``hashes`` must not be empty."""
    minima = np.full(COORDINATES, np.iinfo(np.uint64).max, np.uint64)
    at_once = max(1, 4 * COORDINATES // len(hashes))  # later rounds never replace earlier minima
    for first in range(0, 2 * COORDINATES, at_once):
        rounds = np.arange(first, min(first + at_once, 2 * COORDINATES))
        mixed = _mixed(hashes[None, :] ^ _ROUNDS[rounds][:, None])
        bins = np.where(rounds[:, None] < COORDINATES, mixed % np.uint64(COORDINATES), (rounds[:, None] - COORDINATES).astype(np.uint64))
        values = rounds[:, None].astype(np.uint64) << np.uint64(48) | mixed >> np.uint64(16)
        np.minimum.at(minima, bins.ravel().astype(np.int64), values.ravel())
        if minima.max() < np.iinfo(np.uint64).max:
            break
    return minima


def profile(docs: DataFrame) -> DataFrame:
    """Of every row: set size, a hash of the whole set, band keys and sketch."""
    bands = np.arange(1, BANDS + 1, dtype=np.uint64)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            rows = []
            for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"]):
                found = shingles(text.as_py())
                if len(found):
                    minima = sketch(found)
                    keys = _mixed((minima.reshape(BANDS, ROWS) * _PLACES[:ROWS]).sum(axis=1, dtype=np.uint64) ^ _mixed(bands))
                    rows.append((doc_id, len(found), xxhash.xxh3_128_digest(found.tobytes()), keys.view(np.int64), minima.astype(np.uint8).tobytes()))
                else:
                    rows.append((doc_id, 0, None, None, None))
            yield batch(_PROFILE, rows)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(measure, _PROFILE)


def _shingle_sets(docs: DataFrame) -> DataFrame:
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            sets = [shingles(text.as_py()) for text in part["text"]]
            yield batch(_SET, [(d, x.view(np.int64), sketch(x).astype(np.uint8).tobytes()) for d, x in zip(part["doc_id"].to_pylist(), sets)])

    return docs.mapInArrow(collect, _SET)


def _buckets(profiles: DataFrame) -> DataFrame:
    """Members of every bucket that holds two or more. Large buckets are split into
    blocks, and each pair of blocks meets in a ``cell`` of its own."""
    members = profiles.select("doc_id", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / _BLOCK).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), blocks).cast("int")
    return (members.join(shared, "bucket").select("doc_id", "bucket", own.alias("block"), blocks.alias("blocks"))
            .select("doc_id", "bucket", "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
            .select("doc_id", "block", F.xxhash64("bucket", F.least("block", "other"), F.greatest("block", "other")).alias("cell")))


def _whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pd.DataFrame, list[tuple[int, int]]]]:
    """Rows sorted by ``cell``, with the bounds of each cell; none is cut by the end of a batch."""
    rest = pd.DataFrame()
    for part in batches:
        frame = pd.concat([rest, part.to_pandas()])
        cells = frame["cell"].to_numpy()
        ends = np.flatnonzero(cells[1:] != cells[:-1]) + 1
        yield frame, list(zip([0, *ends[:-1]], ends))
        rest = frame.iloc[ends[-1] if len(ends) else 0:]
    yield rest, [(0, len(rest))] if len(rest) else []


def _matrix(sketches: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(sketches), np.uint8).reshape(len(sketches), -1)


def _likely_links(members: DataFrame) -> DataFrame:
    """For every cell a spanning forest of the pairs (``a`` < ``b``) whose sketches are most alike."""
    def span(ids: np.ndarray, blocks: np.ndarray, sketches: np.ndarray) -> Iterator[tuple[int, int]]:
        pairs = []
        across = blocks.min() != blocks.max()  # pairs within a block meet in that block's own cell
        for i in range(len(ids) - 1):
            alike = (sketches[i + 1:] == sketches[i]).mean(axis=1)
            fits = (alike >= _LIKELY) & (blocks[i + 1:] != blocks[i] if across else True)
            pairs += [(-alike[j], i, i + 1 + j) for j in np.flatnonzero(fits)]
        parent = list(range(len(ids)))

        def root(i: int) -> int:
            while parent[i] != i:
                parent[i] = i = parent[parent[i]]
            return i

        for _, i, j in sorted(pairs):
            if (a := root(i)) != (b := root(j)):
                parent[b] = a
                yield min(ids[i], ids[j]), max(ids[i], ids[j])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame, bounds in _whole_cells(batches):
            if bounds:
                ids, blocks, sketches = frame["doc_id"].to_numpy(), frame["block"].to_numpy(), _matrix(frame["sketch"])
                yield batch("a long, b long", [p for s, e in bounds if e - s > 1 for p in span(ids[s:e], blocks[s:e], sketches[s:e])])

    return members.repartition("cell").sortWithinPartitions("cell").mapInArrow(search, "a long, b long").distinct()


def _missing_links(sets: DataFrame, likely: DataFrame, joined: DataFrame) -> DataFrame:
    """Links between components (``joined``) of one likely group (``likely``).

    The largest component of a group stays in blocks; the members of all others
    visit every block, themselves in blocks too, so no task meets a whole group.
    One link for each visitor and component is enough.
    """
    members = (sets.join(likely.withColumnRenamed("component", "group"), "doc_id").join(joined, "doc_id", "left")
               .withColumn("component", F.coalesce("component", "doc_id")))
    sizes = (members.groupBy("group", "component").agg(F.count("*").alias("n")).groupBy("group")
             .agg(F.max_by("component", F.struct("n", "component")).alias("largest"), F.sum("n").alias("n"), F.max("n").alias("most"))
             .where("n > most").select("group", "largest", F.ceil(F.col("n") / _BLOCK).cast("int").alias("blocks"),
                                       F.ceil((F.col("n") - F.col("most")) / _BLOCK).cast("int").alias("visits")))
    split = members.join(sizes, "group")

    def own(blocks: str) -> Column:
        return F.pmod(F.xxhash64("doc_id"), F.col(blocks)).cast("int")

    def every(blocks: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))

    columns = ["doc_id", "component", "shingles", "sketch", "group"]
    residents = split.select(*columns, F.lit(False).alias("visitor"), own("blocks").alias("block"), every("visits").alias("visit"))
    visitors = split.where("component != largest").select(*columns, F.lit(True).alias("visitor"), own("visits").alias("visit"), every("blocks").alias("block"))
    cells = residents.unionByName(visitors).withColumn("cell", F.xxhash64("group", "block", "visit")).drop("group", "block", "visit")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame, bounds in _whole_cells(batches):
            links = []
            for s, e in bounds:
                cell = frame.iloc[s:e]
                ids, owners, sets, visitor = (cell[c].to_numpy() for c in ("doc_id", "component", "shingles", "visitor"))
                sketches = _matrix(cell["sketch"])
                for v in np.flatnonzero(visitor):
                    likely = ~visitor & (owners != owners[v]) & ((sketches == sketches[v]).mean(axis=1) >= _LIKELY)
                    met = set()
                    for r in np.flatnonzero(likely):
                        if owners[r] not in met:
                            common = len(np.intersect1d(sets[v], sets[r], assume_unique=True))
                            if common >= SIMILARITY * (len(sets[v]) + len(sets[r]) - common):
                                met.add(owners[r])
                                links.append((ids[v], ids[r]))
            yield batch("a long, b long", links)

    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(search, "a long, b long")


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose full sets reach the similarity."""
    both = (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y")), "b"))
    common = F.size(F.array_intersect("x", "y"))
    return both.where(common >= SIMILARITY * (F.size("x") + F.size("y") - common)).select("a", "b")


def components(links: DataFrame) -> DataFrame:
    """``doc_id`` and ``component``, the smallest id reachable, of all ends of ``links`` (``a``, ``b``).

    Each step merges every document into the neighbour of the least hash and keeps
    one link between what is still apart, so the links shrink by a share each time,
    in long chains too.
    """
    def ranked(column: str) -> Column:
        return F.struct(F.xxhash64(column).alias("rank"), F.col(column).alias("id"))

    apart = staged(links.union(links.select("b", "a")).toDF("doc_id", "other").distinct(), "links")
    found = apart.select("doc_id").distinct().withColumn("root", F.col("doc_id"))
    while not apart.isEmpty():
        merged = staged(apart.groupBy("doc_id").agg(F.min(ranked("other")).alias("least"))
                        .select("doc_id", F.least("least", ranked("doc_id"))["id"].alias("into")), "merged")
        found = staged(found.join(merged.toDF("root", "into"), "root", "left")
                       .select("doc_id", F.coalesce("into", "root").alias("root")), "roots")
        apart = staged(apart.join(merged, "doc_id").join(merged.toDF("other", "other_into"), "other").where("into != other_into")
                       .select(F.col("into").alias("doc_id"), F.col("other_into").alias("other")).distinct(), "links")
    smallest = found.groupBy("root").agg(F.min("doc_id").alias("component"))
    return staged(found.join(smallest, "root").select("doc_id", "component"), "components")


def group_near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id`` that
    links reach) and ``kept`` (whether it is its own) for every row.

    Documents are linked if their shingle sets have a Jaccard similarity of 0.75
    or more. Null texts and texts without words link with nothing. Rows that repeat
    a ``doc_id`` share its component; columns besides ``doc_id`` and ``text`` are ignored.
    """
    profiles = staged(profile(docs), "profiles")
    copies = staged(profiles.where("n_shingles > 0").groupBy("copy").agg(F.min("doc_id").alias("doc_id")), "copies")
    distinct = profiles.join(copies.select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    members = _buckets(distinct.select("doc_id", "bands")).join(distinct.select("doc_id", "sketch"), "doc_id")
    forest = staged(_likely_links(members), "pairs")
    likely = components(forest)
    sets = staged(_shingle_sets(docs.select(F.col("doc_id").cast("long"), "text").join(likely, "doc_id", "left_semi")), "shingles")
    links = staged(_confirmed(forest, sets), "links")
    missing = _missing_links(sets, likely, components(links))
    joined = components(links.union(missing))
    classes = staged(copies.join(joined, "doc_id", "left").select("copy", F.coalesce("component", "doc_id").alias("component")), "classes")
    return (profiles.select("doc_id", "n_shingles", "copy").join(classes, "copy", "left")
            .withColumn("component_id", F.coalesce("component", "doc_id"))
            .select("doc_id", "n_shingles", "component_id", (F.col("component_id") == F.col("doc_id")).alias("kept")))
