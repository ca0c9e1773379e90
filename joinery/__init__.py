"""joinery: order, payment, stock and production analytics for a furniture maker, on Spark.

Every report and bulk operation is a function of DataFrames.  Read the stored tables with
:func:`joinery.sources.tables.Tables.load`, then call the operators in
:mod:`joinery.operators`; the ready-made jobs in :mod:`joinery.plans.jobs` take
``(spark, path)`` and return a DataFrame.
"""

__version__ = "0.1.0"
