"""farelens: airfare analytics on Spark.

Loads quarterly fare archives, stages fares and price quotes onto direction-free
routes, builds seasonal fare baselines per route and quarter, scores every quote
against its baseline, ranks deals and routes, checks data quality, and runs the
same scoring incrementally on Structured Streaming.

Every transform is a plain ``DataFrame -> DataFrame`` function that only declares
a logical plan; Catalyst and AQE choose the physical strategy.
"""

__version__ = "0.1.0"
