"""Column expressions shared by the operators.

All of them are built from Spark SQL built-in functions, so they run inside
whole-stage code generation on the executors; none calls back into Python.
"""
