"""Where regular expressions match in texts, with Spark's own functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def matches(text: str, rules: Column, measure: Callable[[Column], Column]) -> Column:
    """For each rule (a struct with ``kind`` and ``pattern``) the sizes of what lies between its matches,
    of the matches, and of their first groups, as ``measure`` counts them."""
    def sizes(found: Column) -> Column:
        return F.transform(found, lambda x: measure(x).cast("int"))

    return F.transform(rules, lambda rule: F.struct(
        rule["kind"].alias("kind"), sizes(F.split(text, rule["pattern"], -1)).alias("gap"),
        sizes(F.regexp_extract_all(text, rule["pattern"], F.lit(0))).alias("size"),
        sizes(F.regexp_extract_all(text, rule["pattern"], F.lit(1))).alias("inner")))


def positions(rows: DataFrame) -> DataFrame:
    """(row, kind, start, end, inner) of every match in ``found``, a column that ``matches`` gave."""
    one = rows.select("row", F.explode("found").alias("x")).select("row", "x.kind", F.posexplode(F.arrays_zip(
        F.slice("x.gap", F.lit(1), F.size("x.size")).alias("gap"), F.col("x.size"), F.col("x.inner"))).alias("n", "m"))
    so_far = Window.partitionBy("row", "kind").orderBy("n").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("m.gap").cast("long") + F.col("m.size")).over(so_far)
    return one.select("row", "kind", end.alias("end"), "m.size", "m.inner").select(
        "row", "kind", (F.col("end") - F.col("size")).alias("start"), "end", "inner")
