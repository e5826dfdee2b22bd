"""Column expressions that print samples back into the rig's log format.

The rig prints reals with C's ``%f``: six decimals, rounded half to even from
the exact binary value of the double.  Java's formatter rounds the shortest
decimal representation half up instead, so ``0.0078125`` would print as
``0.007813`` where the rig prints ``0.007812``.  :func:`fixed6` does the
rounding exactly with double arithmetic (an exact product split in two
doubles).  Its steps are lambdas, which Spark evaluates one by one: generated
as one method they would be too long for the JVM to compile.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# From here on doubles are whole numbers that no longer fit a bigint.
_BIGINT_LIMIT = 2.0 ** 63
# Veltkamp splitting constant 2**27 + 1.
_SPLITTER = 134217729.0
_MICRO = 1000000
# Large whole numbers are held as digits of this base, lowest first.
_BASE = 10 ** 9


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def _rounded(s: Column) -> Column:
    """The product ``p + err`` rounded half to even; ``n`` is ``p`` rounded."""
    n, err, rest = s["n"], s["err"], s["p"] - s["n"]
    up, down = 0.5 - rest, -0.5 - rest
    odd = F.pmod(n, F.lit(2.0)) != 0
    return F.when((err > up) | ((err == up) & odd), n + 1).when((err < down) | ((err == down) & odd), n - 1).otherwise(n)


def _small(size: Column) -> Column:
    """Text of a number from 0 to below 2**63."""
    def product(s: Column) -> Column:
        # The fraction times 1e6 as an exact sum p + err (Dekker's product; 1e6 needs no split).
        split = s["fr"] * _SPLITTER
        return F.struct(s["ip"].alias("ip"), s["fr"].alias("fr"), (s["fr"] * float(_MICRO)).alias("p"), (split - (split - s["fr"])).alias("hi"))

    def error(s: Column) -> Column:
        err = (s["hi"] * float(_MICRO) - s["p"]) + (s["fr"] - s["hi"]) * float(_MICRO)
        return F.struct(s["ip"].alias("ip"), s["p"].alias("p"), F.rint(s["p"]).alias("n"), err.alias("err"))

    def text(s: Column) -> Column:
        carry = s["micro"] >= _MICRO
        return F.concat(F.when(carry, s["ip"] + 1).otherwise(s["ip"]).cast("string"), F.lit("."),
                        F.lpad(F.when(carry, F.lit(0)).otherwise(s["micro"]).cast("string"), 6, "0"))

    parts = _let(size.cast("bigint"), lambda ip: F.struct(ip.alias("ip"), (size - ip.cast("double")).alias("fr")))
    rounded = _let(_let(_let(parts, product), error), lambda s: F.struct(s["ip"].alias("ip"), _rounded(s).cast("bigint").alias("micro")))
    return _let(rounded, text)


def _large(size: Column) -> Column:
    """Text of a finite number from 2**63 on: its leading bits, doubled as often as its exponent says."""
    def over_base(t: Column) -> Column:
        return ((t - t % _BASE) / _BASE).cast("bigint")

    def times(digits: Column, factor: Column) -> Column:
        def step(done: Column, digit: Column) -> Column:
            return _let(digit * factor + done["carry"], lambda t: F.struct(
                over_base(t).alias("carry"), F.concat(done["out"], F.array(t % _BASE)).alias("out")))

        start = F.struct(F.lit(0).cast("bigint").alias("carry"), F.array().cast("array<bigint>").alias("out"))
        return F.aggregate(digits, start, step, lambda s: F.when(s["carry"] > 0, F.concat(s["out"], F.array(s["carry"]))).otherwise(s["out"]))

    def text(exponent: Column) -> Column:
        factors = F.concat(F.array_repeat(F.lit(2 ** 20).cast("bigint"), F.floor(exponent / 20).cast("int")),
                           F.array(F.pow(F.lit(2.0), exponent % 20).cast("bigint")))
        bits = _let((size / F.pow(F.lit(2.0), exponent)).cast("bigint"), lambda q: F.array(q % _BASE, over_base(q)))
        return F.array_join(F.transform(F.reverse(F.aggregate(factors, bits, times)), lambda digit, i: F.when(
            i == 0, digit.cast("string")).otherwise(F.lpad(digit.cast("string"), 9, "0"))), "")

    return F.concat(_let(F.floor(F.log2(size)) - 54, text), F.lit(".000000"))


def fixed6(value: Column) -> Column:
    """A double printed like C ``printf("%f")``, whatever its size.

    NaN prints ``nan``, infinities ``inf`` and ``-inf``; negative zero and
    negative values that round to zero keep their sign (``-0.000000``).
    """
    def text(v: Column) -> Column:
        size = F.abs(v)
        negative = (v < 0) | ((v == 0) & (v.cast("string") == "-0.0"))
        digits = F.when(size < _BIGINT_LIMIT, _small(size)).when(size == float("inf"), "inf").otherwise(_large(size))
        return F.when(F.isnan(v), "nan").when(v.isNotNull(), F.concat(F.when(negative, "-").otherwise(""), digits))

    return _let(value.cast("double"), text)


def with_fixed6(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add text columns printed by :func:`fixed6`; ``columns`` maps each to the double column it prints."""
    return df.select("*", *[fixed6(F.col(source)).alias(new) for new, source in columns.items()])


def with_log_line(df: DataFrame, out: str = "value", keep: tuple[str, ...] | None = None,
                  time: str = "time", cycle: str = "cycle", conf: str = "conf",
                  run: str = "run", x: str = "x", y: str = "y", z: str = "z") -> DataFrame:
    """Add ``time:cycle:conf:run:x,y,z`` with integers in decimal and reals
    printed as C ``%f``; returns ``keep`` columns (default: all) plus ``out``."""
    base = keep if keep is not None else tuple(df.columns)
    texts = with_fixed6(df, {"_t_time": time, "_t_x": x, "_t_y": y, "_t_z": z})
    line = F.concat(F.col("_t_time"), F.lit(":"), F.col(cycle).cast("string"), F.lit(":"),
                    F.col(conf).cast("string"), F.lit(":"), F.col(run).cast("string"),
                    F.lit(":"), F.col("_t_x"), F.lit(","), F.col("_t_y"), F.lit(","),
                    F.col("_t_z"))
    return texts.select(*base, line.alias(out))
