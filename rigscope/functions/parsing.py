"""Column expressions that parse the rig's text log lines.

A log line is ``time:cycle:conf:run:x,y,z``.  Every function here is a plain
Spark column expression, so parsing stays inside whole-stage codegen and never
leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters trimmed from both ends of a field: every code point at or below
# U+0020 (NUL, tab, CR, LF and the other control characters, and space).
CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x21))

# Any control character (U+0000 to U+001F).
CONTROL_PATTERN = "[\\x00-\\x1f]"

# Field order of a log line.
SAMPLE_FIELDS = ("time", "cycle", "conf", "run", "x", "y", "z")
INTEGER_FIELDS = ("cycle", "conf", "run")
REAL_FIELDS = ("time", "x", "y", "z")

# An optionally signed decimal integer.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# An optionally signed decimal real, with an optional exponent.
REAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Spark's string-to-double cast (Java's parser) accepts REAL_PATTERN plus
# hexadecimal literals (which contain an x), type suffixes (a trailing f or d)
# and the words NaN and Infinity.  A field without an x whose last character
# is a digit or a point is therefore valid exactly when the cast succeeds.
PLAIN_LAST_CHARS = tuple("0123456789.")
# Special reals, matched case-insensitively.
NAN_WORDS = ("nan", "+nan", "-nan")
POSITIVE_INFINITY_WORDS = ("inf", "+inf", "infinity", "+infinity")
NEGATIVE_INFINITY_WORDS = ("-inf", "-infinity")


def trim_controls(c: Column) -> Column:
    """Strip characters at or below U+0020 from both ends."""
    return F.btrim(c, F.lit(CONTROL_AND_SPACE))


def integer_of_trimmed(t: Column) -> Column:
    """Strict 64-bit integer from a trimmed field: optional sign and decimal
    digits, else NULL. The cast rejects everything else and overflow, but trims
    U+007F, so fields that hold it are ruled out first."""
    return F.when(~t.contains("\x7f"), t.try_cast("bigint"))


def real_of_trimmed(t: Column) -> Column:
    """Strict double from a trimmed field: decimal or exponent notation, or
    nan/inf/infinity with an optional sign in any case, else NULL."""
    plain = (~t.contains("x") & ~t.contains("X")
             & F.substring(t, -1, 1).isin(*PLAIN_LAST_CHARS))
    word = F.lower(t)
    return (
        F.when(plain, t.try_cast("double"))
        .when(word.isin(*NAN_WORDS), F.lit(float("nan")))
        .when(word.isin(*POSITIVE_INFINITY_WORDS), F.lit(float("inf")))
        .when(word.isin(*NEGATIVE_INFINITY_WORDS), F.lit(float("-inf")))
    )


def parse_integer(field: Column) -> Column:
    """Strict 64-bit integer: optional sign and decimal digits, else NULL."""
    return integer_of_trimmed(trim_controls(field))


def parse_real(field: Column) -> Column:
    """Strict double: decimal or exponent notation, or nan/inf in any case."""
    return real_of_trimmed(trim_controls(field))


def split_line(value: Column) -> Column:
    """Split a line on every ':' and ','."""
    return F.split(value, "[:,]", -1)


def _trimmed_fields(df: DataFrame, text: Column, keep: list[str]) -> tuple[DataFrame, list[Column]]:
    """The field count ``_n`` and each trimmed field as a column of its own, and
    the typed fields as expressions over them.

    Lines without control characters (almost all of them) only need Spark's
    fast space trim; the others get the full trim of every character at or
    below U+0020.
    """
    split = df.select(*keep, split_line(text).alias("_parts"),
                      text.rlike(CONTROL_PATTERN).alias("_ctl"))

    def trimmed_field(i: int) -> Column:
        raw = F.get("_parts", i)
        return F.when(F.col("_ctl"), trim_controls(raw)).otherwise(F.trim(raw))

    trimmed = split.select(
        *keep, F.size("_parts").alias("_n"),
        *[trimmed_field(i).alias(f"_t{i}") for i in range(len(SAMPLE_FIELDS))])
    fields = []
    for i, name in enumerate(SAMPLE_FIELDS):
        t = F.col(f"_t{i}")
        fields.append((integer_of_trimmed(t) if name in INTEGER_FIELDS
                       else real_of_trimmed(t)).alias(name))
    return trimmed, fields


def parse_fields(df: DataFrame, text: Column, keep: list[str]) -> DataFrame:
    """Parse a text column into the seven typed fields by plain projections, so
    that only the fields a query goes on to use are parsed."""
    trimmed, fields = _trimmed_fields(df, text, keep)
    return trimmed.select(*keep, *fields)


def parse_lines(df: DataFrame, text: Column, keep: list[str],
                n_fields: str = "_n_fields") -> DataFrame:
    """Parse a text column into the field count and the seven typed fields, for
    queries that check them all.

    All fields are parsed inside one ``inline`` generator: a later filter on
    the parsed columns cannot be pushed below it, which would otherwise
    re-evaluate each parse inside the filter.
    """
    trimmed, fields = _trimmed_fields(df, text, keep)
    return trimmed.select(*keep, F.inline(F.array(F.struct(F.col("_n").alias(n_fields),
                                                             *fields))))


def is_complete(n_fields: Column) -> Column:
    """True when a split line has exactly seven fields and all of them parsed."""
    ok = n_fields == len(SAMPLE_FIELDS)
    for name in SAMPLE_FIELDS:
        ok = ok & F.col(name).isNotNull()
    return ok


def decode_utf8_strict(b: Column) -> Column:
    """Decode bytes as UTF-8, NULL when they are not valid UTF-8."""
    return F.try_validate_utf8(b.cast("string"))
