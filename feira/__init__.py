"""feira: marketplace order, delivery, payment and review analytics on Spark.

The package is a set of plain ``DataFrame -> DataFrame`` and ``Column -> Column``
functions grouped by concern:

* ``feira.sources``   -- table loading, declared schemas, CSV/JSON/JDBC edges, catalog writes
* ``feira.functions`` -- scalar column expressions (calendar, text cleaning, ratios)
* ``feira.operators`` -- reusable relational and statistical building blocks
* ``feira.plans``     -- the analytics jobs themselves (commerce, delivery, payments,
                         profiling, review text, sentiment models, page extraction, ETL)
* ``feira.streaming`` -- Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
