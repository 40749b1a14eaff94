"""Column expressions used by every stage.

All of them are built from Spark's native functions so they run inside
whole-stage code generation; none is a Python UDF.
"""
