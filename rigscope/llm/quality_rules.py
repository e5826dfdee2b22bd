"""Drop documents whose statistics are unlike those of their language and source.

Robust multivariate outliers: for every stratum (a language and source) the
minimum covariance determinant is approached by concentration steps. Each step
keeps the ``CORE`` share of documents nearest to the centre and refits centre
and covariance on them, so junk cannot widen its own stratum's bounds. The fewer
documents a stratum has, the more its language counts in its bounds. All steps
are aggregates over a table of a few numbers per document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigscope.llm.tables import let, staged

_BLANK = r"[\x20\x09-\x0D]+"
WINDOW = 8
CORE = 0.75
STEPS = 3
#: Squared distance beyond which a document is an outlier; 3 degrees of freedom,
#: exceeded by one in a million of normally distributed documents.
CUTOFF = 30.7
#: Median of the chi-squared distribution with 3 degrees of freedom.
_MEDIAN = 2.366
#: Least standard deviation of each statistic: most documents have no symbol or
#: repetition at all, and a few of either are no fault.
_LEAST = (0.08, 0.25, 0.08)
#: The language counts in a stratum's centre and covariance like so many documents.
LANGUAGE_WEIGHT = 50
#: A stratum is split into so many parts where its documents meet its bounds: one source may hold any share of a corpus.
PARTS = 64
_AXES = range(3)
_PAIRS = [(i, j) for i in _AXES for j in _AXES if i <= j]


def repeated_words(words: Column, width: int = WINDOW) -> Column:
    """How many words lie in windows of ``width`` words that occur twice or more."""
    def covered(sorted_windows: Column) -> Column:
        twice = F.filter(sorted_windows, lambda w, i: (w["hash"] == F.get(sorted_windows, i - 1)["hash"])
                         | (w["hash"] == F.get(sorted_windows, i + 1)["hash"]))
        at = F.sort_array(F.transform(twice, lambda w: w["at"]))
        return let(at, lambda p: F.aggregate(
            F.transform(p, lambda x, i: F.least(F.lit(width), F.get(p, i + 1) - x)), F.lit(0), lambda a, x: a + x))

    def count(hashes: Column) -> Column:
        pairs = F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(let(F.sort_array(pairs), covered))

    windows = F.transform(F.sequence(F.lit(1), F.size(words) - width + 1), lambda i: F.xxhash64(F.slice(words, i, width)))
    return F.when(F.size(words) < width, 0).otherwise(let(windows, count))


def count_text(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``source`` and the counts of every whole text; a null text has none."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    words = let(F.array_remove(F.split(text, _BLANK), ""), lambda w: F.struct(
        F.size(w).alias("n_words"), repeated_words(w).alias("n_repeat_words")))
    return docs.select(
        F.col("doc_id"), F.col("lang"), F.col("source"), words.alias("w"),
        F.length(F.regexp_replace(text, _BLANK, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    ).select("doc_id", "lang", "source", F.col("w.n_words").cast("long").alias("n_words"), "word_chars", "n_symbols",
             "n_dup_lines", F.col("w.n_repeat_words").cast("long").alias("n_repeat_words"))


def _vectors(counts: DataFrame) -> DataFrame:
    """Add the transformed statistics ``x0`` to ``x2``, the ``stratum`` and its ``language``. Twenty
    ordinary words are added to every text, so that short ones do not stand out."""
    words, language = F.col("n_words") + 20, F.coalesce("lang", F.lit(""))
    return counts.withColumns({
        "x0": F.log((F.col("word_chars") + 100) / words), "x1": F.log1p(10 * F.col("n_symbols") / words),
        "x2": (F.col("n_repeat_words") + F.col("n_dup_lines")) / words,
        "part": F.pmod(F.xxhash64("doc_id", "word_chars", "n_words"), F.lit(PARTS)),
        "stratum": F.concat(F.lit("source\t"), language, F.lit("\t"), F.coalesce("source", F.lit(""))),
        "language": F.concat(F.lit("language\t"), language)})


def _distance(centred: list[Column]) -> Column:
    """Squared Mahalanobis distance, from the covariance ``s00`` to ``s22``."""
    s = {(i, j): F.col(f"s{min(i, j)}{max(i, j)}") for i in _AXES for j in _AXES}

    def cofactor(i: int, j: int) -> Column:
        (a, b), (c, d) = [k for k in _AXES if k != i], [k for k in _AXES if k != j]
        return (s[a, c] * s[b, d] - s[a, d] * s[b, c]) * (-1) ** (i + j)

    determinant = sum((s[0, j] * cofactor(0, j) for j in _AXES), F.lit(0.0))
    return sum((centred[i] * centred[j] * cofactor(i, j) for i in _AXES for j in _AXES), F.lit(0.0)) / determinant


def _of_stratum(vectors: DataFrame, table: DataFrame, how: str = "inner") -> DataFrame:
    """Join a table of one row a stratum, whose rows are copied to every part of it."""
    parts = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(PARTS - 1).cast("long")))
    return vectors.join(table.withColumn("part", parts), ["stratum", "part"], how)


def _with_distance(vectors: DataFrame, fits: DataFrame) -> DataFrame:
    return (_of_stratum(vectors, fits)
            .withColumn("distance", _distance([F.col(f"x{i}") - F.col(f"m{i}") for i in _AXES]))
            .drop(*fits.drop("stratum").columns))


def _floored(i: int, j: int, value: Column) -> Column:
    return (F.coalesce(value, F.lit(0.0)) + (_LEAST[i] ** 2 if i == j else 0.0)).alias(f"s{i}{j}")


def fit_strata(vectors: DataFrame, steps: int = STEPS) -> DataFrame:
    """Robust centre ``m0`` to ``m2`` and covariance of each stratum, one row each."""
    middle = vectors.groupBy("stratum").agg(*[F.percentile_approx(f"x{i}", [0.25, 0.5, 0.75], 1000).alias(f"q{i}") for i in _AXES])
    fits = staged(middle.select(
        "stratum", *[F.col(f"q{i}")[1].alias(f"m{i}") for i in _AXES],
        *[_floored(i, j, ((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349) ** 2 if i == j else F.lit(0.0)) for i, j in _PAIRS]), "strata")
    for _ in range(steps):
        measured = _with_distance(vectors, fits)
        near = staged(measured.groupBy("stratum").agg(F.percentile_approx("distance", CORE, 1000).alias("_core")), "cores")
        core = _of_stratum(measured, near).where("distance <= _core")
        fits = staged(core.groupBy("stratum").agg(
            *[F.avg(f"x{i}").alias(f"m{i}") for i in _AXES],
            *[_floored(i, j, F.covar_pop(f"x{i}", f"x{j}")) for i, j in _PAIRS]), "strata")
    # The core is narrower than the whole: widen it until the median distance is that of a normal distribution.
    spread = _with_distance(vectors, fits).groupBy("stratum").agg(
        F.greatest(F.percentile_approx("distance", 0.5, 1000) / _MEDIAN, F.lit(1.0)).alias("_wider"))
    return staged(fits.join(spread, "stratum").select(
        "stratum", *[f"m{i}" for i in _AXES], *[(F.col(f"s{i}{j}") * F.col("_wider")).alias(f"s{i}{j}") for i, j in _PAIRS]), "strata")


def fit_blended(vectors: DataFrame, language_weight: float) -> DataFrame:
    """Centre and covariance of each stratum, blended by its number of documents with those of its language."""
    axes = [f"x{i}" for i in _AXES]
    fits = fit_strata(vectors.select(F.explode(F.array("stratum", "language")).alias("stratum"), "part", *axes))
    values = [c for c in fits.columns if c != "stratum"]
    own = F.col("_n") / (F.col("_n") + language_weight)
    return (vectors.groupBy("stratum", "language").agg(F.count("*").alias("_n")).join(fits, "stratum")
            .join(fits.select(F.col("stratum").alias("language"), *[F.col(v).alias(f"_{v}") for v in values]), "language")
            .select("stratum", *[(own * F.col(v) + (1 - own) * F.col(f"_{v}")).alias(v) for v in values]))


def judge(docs: DataFrame, language_weight: float = LANGUAGE_WEIGHT, cutoff: float = CUTOFF) -> DataFrame:
    """Counts of every document with ``base_failed``, ``distance`` and ``kept``.

    ``base_failed``: under 20 words, or more than 30 % of the words in repeated
    windows. Such documents are not kept, nor do they shape the strata. ``docs``
    needs ``doc_id``, ``text``, ``lang`` and ``source``; a null language or
    source is a value like any other, and repeated rows are judged each.
    """
    counts = count_text(docs).withColumn(
        "base_failed", (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")))
    vectors = staged(_vectors(counts), "vectors")
    fits = staged(fit_blended(vectors.where(~F.col("base_failed")), language_weight), "strata")
    columns = [c for c in fits.columns if c != "stratum"]
    measured = _of_stratum(vectors, fits, "left").withColumn(
        "distance", _distance([F.col(f"x{i}") - F.col(f"m{i}") for i in _AXES]))
    return measured.withColumn(
        "kept", ~F.col("base_failed") & F.coalesce(F.col("distance") <= cutoff, F.lit(True))
    ).drop(*columns, "stratum", "language", "part", "x0", "x1", "x2")
