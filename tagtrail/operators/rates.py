"""Exact ratios and measure helpers for marts.

Rates in the marts are ratios of sums rounded half up to a fixed number of
places. Doubles would round some exact halves the wrong way, so the ratio is
computed with exact integral division on decimals: for non-negative ``n`` and
positive ``d``, ``round_half_up(n / d, p) = ((2 * n * 10^p + d) div (2 * d)) / 10^p``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def round_ratio(num, den, places: int, scale: int = 1, on_zero=None,
                precision: int = 10) -> Column:
    """``num * scale / den`` rounded half up to ``places`` decimals.

    ``num`` and ``den`` are non-negative integers or decimals with at most six
    decimal places. A zero or NULL denominator gives ``on_zero`` (NULL by
    default). The result is ``decimal(precision, places)``.
    """
    n = _c(num).cast("decimal(38,6)")
    d = _c(den).cast("decimal(38,6)")
    unit = 10 ** places
    q = F.call_function("div", n * F.lit(2 * scale * unit) + d, d * F.lit(2))
    value = (q.cast("decimal(38,0)") / F.lit(unit)).cast(f"decimal({precision},{places})")
    zero = F.lit(on_zero).cast(f"decimal({precision},{places})")
    return F.when(d.isNull() | (d == 0), zero).otherwise(value)


def percent(num, den, on_zero=0) -> Column:
    """Percentage to 2 places, as in the daily marts (0 on a zero denominator)."""
    return round_ratio(num, den, 2, scale=100, on_zero=on_zero)


def fraction(num, den, places: int = 4, precision: int = 10) -> Column:
    """Fraction to ``places`` places, NULL on a zero denominator (monthly reports)."""
    return round_ratio(num, den, places, scale=1, on_zero=None, precision=precision)


def count_if(cond: Column) -> Column:
    """Number of rows where ``cond`` holds, as bigint (0 for none)."""
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def allocate(amounts: DataFrame, targets: DataFrame, keys: list[str], measure: str, names: list[str],
             weight: str | None = None) -> DataFrame:
    """Split each whole number ``amounts.measure`` over the rows of ``targets`` with equal ``keys``.

    Shares are whole numbers that add up exactly (largest remainder): each target gets
    its quota rounded down, by ``weight`` (a positive whole number) or evenly, and what is left goes in
    single units to the largest remainders, of equal ones to the first ``names``. The
    result has the columns of ``amounts`` and ``names``; an amount without a target
    stays whole, with NULL ``names``. Rows of ``amounts`` must differ in more than the measure.
    """
    dealt = targets.select(*keys, *names, (F.col(weight) if weight else F.lit(1)).cast("decimal(18,0)").alias("_weight"))
    rows = amounts.join(dealt, keys, "left")
    each = Window.partitionBy(*[c for c in amounts.columns if c != measure])
    total, whole = F.col(measure).cast("decimal(19,0)"), F.coalesce(F.sum("_weight").over(each), F.lit(1))
    quota = (rows.withColumn("_product", total * F.coalesce("_weight", F.lit(1))).withColumn("_whole", whole)
             .withColumn("_share", F.expr("_product div _whole")).withColumn("_rest", F.expr("_product % _whole")))
    first = each.orderBy(F.col("_rest").desc(), *names)
    left = F.col(measure) - F.sum("_share").over(each)
    share = F.col("_share") + F.when(F.row_number().over(first) <= left, 1).otherwise(0)
    return quota.withColumn(measure, share.cast("bigint")).select(*amounts.columns, *names)
