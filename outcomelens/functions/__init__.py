"""Scalar functions.

Apart from ``kernels``, each function takes and returns Spark SQL expression strings, for use
with ``selectExpr``, ``where`` or ``expr``. The tables are wide, and a projection built from
strings needs one JVM call per column rather than one per operator.
"""
