"""sparkbars: price-history analytics and moving-average strategy backtests on Apache Spark.

The package is organised by role:

* ``sources``   - readers for stored bars, saved provider responses, CSV downloads and company
                  lists; sinks that replace stored stages and export JSON lines.
* ``functions`` - column expressions (price sanity, returns, chart interpolation).
* ``operators`` - DataFrame-to-DataFrame building blocks (cleaning, averages, signals, trades,
                  reports, calendars, game bookkeeping, quality checks).
* ``plans``     - whole jobs that read a folder of tables, chain operators, store their stages
                  and return the result.
* ``streaming`` - Structured Streaming jobs (moving averages, signals and payload ingest).
"""

__version__ = "0.1.0"
