"""Text rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from joinery import labels


def product_group(name: Column) -> Column:
    """Product group from the product name: the first rule with a fragment in the name wins.

    Matching ignores case, Polish capitals included (``lower`` folds Ł to ł), and surrounding
    spaces cannot affect a substring test.
    """
    folded = F.lower(name)
    expr = None
    for fragments, group in labels.PRODUCT_GROUP_RULES:
        cond = None
        for fragment in fragments:
            hit = folded.contains(fragment)
            cond = hit if cond is None else (cond | hit)
        expr = F.when(cond, F.lit(group)) if expr is None else expr.when(cond, F.lit(group))
    return expr.otherwise(F.lit(labels.PRODUCT_GROUP_OTHER))


def int_ceil_div(num: Column, den: Column) -> Column:
    """Exact ceiling of num / den for integers with den > 0."""
    quotient = F.floor(num / den).cast("long")
    quotient = (
        F.when(quotient * den > num, quotient - 1)
        .when((quotient + 1) * den <= num, quotient + 1)
        .otherwise(quotient)
    )
    return F.when(quotient * den == num, quotient).otherwise(quotient + 1)
