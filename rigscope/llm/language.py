"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1. Three neighbouring letters
are bound into one vector: the first is rotated twice, the second once, and the
three are multiplied. Adding the vectors of all trigrams bundles a text, and
adding those of all texts of a language gives its prototype. A text speaks the
language whose prototype has the largest cosine with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigscope.llm.tables import batch, summed

DIMENSIONS = 512
#: The answer for a text without letters.
UNDETERMINED = "und"
#: Trigram vectors built at once, to bound memory for very long texts.
_AT_ONCE = 4096


@lru_cache(maxsize=20_000)
def _letter_vector(code: int, dimensions: int) -> np.ndarray:
    return (np.random.default_rng([7, code]).integers(0, 2, dimensions) * 2 - 1).astype(np.int8)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def text_vectors(texts: list[str | None], dimensions: int = DIMENSIONS) -> np.ndarray:
    """The bundled trigrams of each text as a row, all 0 without a letter.

    Letters count in lower case, a run of other characters as one space, and
    a text begins and ends with a space.
    """
    padded = [f" {(text or '').lower()} \0" for text in texts]
    ends = np.cumsum([len(text) for text in padded]) - 1
    codes = np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    codes[~_letters()[codes]] = ord(" ")
    codes[ends] = 0
    kept = np.append(True, (codes[1:] != ord(" ")) | (codes[:-1] != ord(" ")))
    owner = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=-1))[kept]
    known, at = np.unique(codes[kept], return_inverse=True)
    inside = (known[at[:-2]] > 0) & (known[at[1:-1]] > 0) & (known[at[2:]] > 0)
    grams, gram = np.unique(((at[:-2] * len(known) + at[1:-1]) * len(known) + at[2:])[inside], return_inverse=True)
    owner = owner[:-2][inside]
    third = np.stack([_letter_vector(int(c), dimensions) for c in known])
    first, second = np.roll(third, 2, axis=1), np.roll(third, 1, axis=1)
    bundles = np.zeros((len(texts), dimensions), np.float32)
    for start in range(0, len(grams), _AT_ONCE):
        rest, c = np.divmod(grams[start:start + _AT_ONCE], len(known))
        a, b = np.divmod(rest, len(known))
        part = (gram >= start) & (gram < start + _AT_ONCE)
        counts = np.bincount(owner[part] * len(c) + gram[part] - start, minlength=len(texts) * len(c))
        bundles += counts.reshape(len(texts), -1).astype(np.float32) @ (first[a] * second[b] * third[c]).astype(np.float32)
    return bundles


def _in_parts(texts: list[str | None], characters: int = 200_000) -> Iterator[slice]:
    """Runs of texts of about so many characters, at least one text each."""
    start = held = 0
    for end, text in enumerate(texts, 1):
        held += len(text or "")
        if held > characters or end == len(texts):
            yield slice(start, end)
            start, held = end, 0


def learn_prototypes(docs: DataFrame, dimensions: int = DIMENSIONS) -> dict[str, np.ndarray]:
    """The prototype of every ``lang`` in ``docs``, at unit length.

    Texts count by direction, not by length. Rows without language or letters
    teach nothing. The driver holds one vector a language.
    """
    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for part in batches:
            langs, texts = np.array(part["lang"].to_pylist()), part["text"].to_pylist()
            for run in _in_parts(texts):
                vectors = text_vectors(texts[run], dimensions).astype(np.float64)
                vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
                for lang in set(langs[run].tolist()):
                    sums[lang] = sums.get(lang, 0.0) + vectors[langs[run] == lang].sum(axis=0)
        yield batch("key string, vector binary", [(k, v.tobytes()) for k, v in sums.items()])

    found = summed(docs.select("lang", "text").where("lang is not null")
                   .mapInArrow(bundle, "key string, vector binary"))
    return {lang: found[lang] / np.linalg.norm(found[lang]) for lang in sorted(found) if found[lang].any()}


def language_of(text: Column, prototypes: dict[str, np.ndarray]) -> Column:
    """``lang_pred`` and ``score`` (the cosine, at least 0) of a text column.

    ``UNDETERMINED`` with score 0 stands for null texts, texts without a letter,
    and all texts when no prototype was learnt. Of equal cosines the first
    language by name wins.
    """
    langs = np.array([*prototypes, UNDETERMINED], dtype=object)
    matrix = np.stack([*prototypes.values(), np.zeros(len(next(iter(prototypes.values()), [0.0])))])

    @F.pandas_udf("lang_pred string, score double")
    def compare(texts: pd.Series) -> pd.DataFrame:
        texts, found, scores = texts.tolist(), [], []
        for run in _in_parts(texts):
            vectors = text_vectors(texts[run], matrix.shape[1])
            lengths = np.linalg.norm(vectors, axis=1)
            cosines = vectors @ matrix.T / np.maximum(lengths, 1e-9)[:, None]
            best = np.where(lengths > 0, cosines[:, :-1].argmax(axis=1) if prototypes else -1, -1)
            found.extend(langs[best])
            scores.extend(np.clip(cosines[np.arange(len(best)), best], 0, 1))
        return pd.DataFrame({"lang_pred": found, "score": scores})

    # Spark repeats a deterministic function below a filter on its result.
    return compare.asNondeterministic()(text)


def identify(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every row; other columns are ignored."""
    return docs.select("doc_id", language_of(F.col("text"), prototypes).alias("_found")).select("doc_id", "_found.*")
