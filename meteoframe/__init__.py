"""meteoframe: daily weather-station observations on Spark.

Subpackages:

- `sources`: read stored tables and raw delivered files; parse observation
  lines, station and country lists and city daily summaries.
- `functions`: column expressions (text parsing, unit conversion, geometry).
- `operators`: DataFrame operators the jobs are built from.
- `plans`: the jobs, each taking (spark, tables_dir, **parameters).
- `streaming`: Structured Streaming ingestion of delivered files.
"""

__version__ = "0.1.0"
