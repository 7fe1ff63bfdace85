"""staylens: Spark jobs for short-term rental listing analytics.

Raw listing CSV lines are parsed once into accepted listings and a rejects
table; dashboard reports, snapshot histories, data-quality checks and
models are composable ``DataFrame -> DataFrame`` functions built from
Spark's own expressions, so Catalyst plans and distributes all of the work.
"""

__version__ = "0.1.0"
