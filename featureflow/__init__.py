"""featureflow: feature engineering, regression, event streams and text counts on Spark.

The package is organised by layer:

* ``functions``  column expressions (lenient number parsing, usage percentages, tokens)
* ``sources``    readers for parquet tables, header CSV, staged CSV streams, text files, JDBC
* ``operators``  DataFrame -> DataFrame building blocks (preparation, features, regression,
                 chi-square, top-k, approximate statistics)
* ``streaming``  Structured Streaming runners and sinks (bounded drains, idempotent batch sinks)
* ``plans``      the named jobs, each a function of ``(spark, tables_dir)`` or of DataFrames
"""

__version__ = "0.1.0"
