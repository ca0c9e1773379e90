"""Numbers for rows whose own ids may be missing or shared."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joinery.functions.frames import cut


def free_name(rows: DataFrame, name: str) -> str:
    """``name``, or something like it that no column of ``rows`` is called."""
    taken = {c.lower() for c in rows.columns}
    while name.lower() in taken:
        name += "_"
    return name


def numbered(rows: DataFrame) -> tuple[DataFrame, str]:
    """The rows, stored with a number for each, and the name of its column."""
    name = free_name(rows, "row")
    return cut(rows.withColumn(name, F.monotonically_increasing_id())), name
