"""Loading tables from text, where any value may turn out not to be what its column declares."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, NumericType, StringType, StructField

from joinery import schema
from joinery.functions.frames import conform, cut
from joinery.operators.procedures import Outcome

PROBLEM_COLUMNS = "table_name string, column_name string, row_id bigint, original_text string, problem string"
_NUMBER = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"


def value_problem(field: StructField) -> Column:
    """What keeps a text from being a value of ``field``, or NULL.

    ``out_of_range`` is a number that the type can't hold: too large, or with more decimals than it keeps.
    """
    text = F.col(field.name)
    if isinstance(field.dataType, StringType):
        return F.lit(None).cast("string")
    lost = text.try_cast(field.dataType).isNull()
    if not isinstance(field.dataType, NumericType):
        return F.when(text.isNotNull() & lost, F.lit("not_a_date"))
    if isinstance(field.dataType, DecimalType):
        lost = lost | text.rlike(rf"\.\d{{{field.dataType.scale}}}\d*[1-9]")
    return F.when(text.isNotNull() & lost, F.when(text.rlike(_NUMBER), F.lit("out_of_range")).otherwise(F.lit("not_a_number")))


def load_texts(texts: dict[str, DataFrame]) -> Outcome:
    """Turn tables whose values are all text into typed ones.

    The report names every value that doesn't fit its column, with its original text, once for equal rows.  Rows with
    such a value are set aside whole, still as text, in ``rejected_<table>``; the others are in ``<table>``.
    """
    tables, reports = {}, []
    for name, rows in texts.items():
        fields = schema.struct(name).fields
        found = F.array_compact(F.array(*[F.when(value_problem(f).isNotNull(), F.struct(
            F.lit(f.name).alias("column_name"), F.col(f.name).alias("original_text"), value_problem(f).alias("problem")))
            for f in fields]))
        judged = cut(rows.withColumn("_problems", found))
        tables[name] = conform(judged.where("size(_problems) = 0"), schema.TABLE_DDL[name])
        bad = judged.where("size(_problems) > 0")
        tables[f"rejected_{name}"] = bad.drop("_problems")
        reports.append(conform(bad.select(
            F.lit(name).alias("table_name"), F.col(fields[0].name).try_cast("bigint").alias("row_id"),
            F.explode("_problems").alias("x")).select("table_name", "row_id", "x.*"), PROBLEM_COLUMNS).distinct())
    return Outcome(report=reduce(DataFrame.unionByName, reports), tables=tables)
