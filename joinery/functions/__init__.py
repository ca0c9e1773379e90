"""Column expressions and small DataFrame helpers shared by the operators.

Everything here is built from ``pyspark.sql.functions``, so it stays inside whole-stage codegen.
"""
