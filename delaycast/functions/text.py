"""Text expressions for report lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Significant digits tried for the shortest exact rendering of a double.
_MAX_DIGITS = 17


def with_double_text(df: DataFrame, src: str, out: str) -> DataFrame:
    """Add ``out``: the shortest text that reads back as the double ``src``, laid out like Java's.

    Decimal notation with at least one digit after the point (``25.0``,
    ``12.5``, ``37.333333333333336``) for magnitudes in [0.001, 10 000 000), and
    ``d.dddE-n`` / ``d.dddEn`` otherwise (``9.98E-4``, ``1.0E7``). Spark's own
    cast prints one digit too many for some doubles, so the digits come from the
    shortest ``%.{p}e`` rendering that reads back exactly.

    The work is split over several projections, each intermediate computed
    once, so the expression stays small however often a part is reused.
    """
    keep = df.columns
    v = F.col(src).cast("double")
    cands = [f"_c{p}" for p in range(_MAX_DIGITS)]
    staged = df.select(
        *keep, v.alias("_v"), F.abs(v).alias("_a"),
        *[F.format_string(f"%.{p}e", F.abs(v)).alias(c) for p, c in enumerate(cands)],
    )
    sci = F.coalesce(*[F.when(F.col(c).try_cast("double") == F.col("_a"), F.col(c)) for c in cands[:-1]], F.col(cands[-1]))
    staged = staged.select(*keep, "_v", "_a", sci.alias("_sci"))
    stripped = F.regexp_replace(F.regexp_replace(F.substring_index("_sci", "e", 1), r"\.", ""), "0+$", "")
    staged = staged.select(
        *keep, "_v", "_a",
        stripped.alias("_d0"),
        F.substring_index("_sci", "e", -1).cast("int").alias("_e"),
    )
    staged = staged.select(
        *keep, "_v", "_a", "_e", F.when(F.col("_d0") == "", F.lit("0")).otherwise(F.col("_d0")).alias("_d")
    ).withColumn("_n", F.length("_d"))

    d, e, n, a, x = F.col("_d"), F.col("_e"), F.col("_n"), F.col("_a"), F.col("_v")
    int_part = F.rpad(d, F.greatest(e + 1, F.lit(1)), F.lit("0"))
    frac_part = F.when(n > e + 1, F.substr(d, e + 2, n)).otherwise(F.lit("0"))
    decimal = F.when(e >= 0, F.concat(int_part, F.lit("."), frac_part)).otherwise(
        F.concat(F.lit("0."), F.repeat(F.lit("0"), -e - 1), d)
    )
    tail = F.when(n > 1, F.substr(d, F.lit(2), n)).otherwise(F.lit("0"))
    scientific = F.concat(F.substr(d, F.lit(1), F.lit(1)), F.lit("."), tail, F.lit("E"), e.cast("string"))
    body = F.when((a >= 1e-3) & (a < 1e7), decimal).otherwise(scientific)
    sign = F.when(x < 0, F.lit("-")).otherwise(F.lit(""))
    text = (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(x), F.lit("NaN"))
        .when(x == float("inf"), F.lit("Infinity"))
        .when(x == float("-inf"), F.lit("-Infinity"))
        .when(x == 0, F.lit("0.0"))
        .otherwise(F.concat(sign, body))
    )
    return staged.select(*keep, text.alias(out))
