"""quarry: exploratory and statistical analysis of large tables on Spark.

The package is organised in layers:

* ``quarry.functions``  - Column helpers (counter parsing, percentages, bands, labels).
* ``quarry.sources``    - reading and writing tables: Parquet, CSV, JDBC, staged tables.
* ``quarry.operators``  - reusable DataFrame -> DataFrame operators: global ranks and
  percentiles without a single-partition stage, moments and z-scores, contingency tables,
  chi-square and Kruskal-Wallis tests, sketches, lexicon sentiment, profiling.
* ``quarry.plans``      - the four studies (epidemic panel, music charts, short videos,
  airline operations) expressed with those operators.
* ``quarry.streaming``  - Structured Streaming jobs that keep study results current.

Every operator takes and returns DataFrames and leaves physical planning to Catalyst.
"""

__version__ = "0.1.0"
