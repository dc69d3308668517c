"""Row-level logic as Spark SQL expressions.

Every function takes SQL expressions (usually column names) and returns one, for use in
``selectExpr``, ``where`` or ``F.expr``. They use only built-in functions, so they run in the JVM,
work in batch and streaming queries, and are independent of the session time zone and ANSI mode.
"""
