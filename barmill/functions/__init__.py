"""Row-level and window calculations, written as Spark SQL expressions.

Each function takes column names or expressions and returns an expression for use with `selectExpr`,
`where`, `F.expr` or the helpers in `formulas`. All expressions run in the JVM. They are SQL strings
because Spark parses a whole expression in one call, whereas every `Column` operator costs several
Py4J calls, which adds up to seconds when building a screening query.
"""
