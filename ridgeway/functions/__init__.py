"""Row-level functions.

Most take and return Spark SQL expression strings, so they compose like ordinary functions and can be passed to
`selectExpr`, `where` or `F.expr`. NumPy is used only where Spark SQL has no equivalent.
"""
