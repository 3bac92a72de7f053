"""Jobs: read the raw tables under a root folder, compose operators, return or write results.

Every job takes ``(spark, root)`` plus keyword parameters with documented
defaults, where ``root`` is the folder holding one Parquet file per raw table.
"""
