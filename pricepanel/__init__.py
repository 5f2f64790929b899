"""pricepanel: daily price panels on Spark.

Indicators, splits, forecasters, feed settlement, storage benchmarks and
dashboard queries as DataFrame jobs. Whole jobs taking ``(spark, tables_dir)``
live in :mod:`pricepanel.plans`; the operators they compose are in
:mod:`pricepanel.operators`, :mod:`pricepanel.sources`,
:mod:`pricepanel.models` and :mod:`pricepanel.streaming`.
"""

__version__ = "0.1.0"
