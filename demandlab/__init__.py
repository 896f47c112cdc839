"""Spark-native weekly demand analytics and the data preparation around it.

The package is organised by layer:

* ``functions``  - Column expressions (ISO-week arithmetic, text cleanup).
* ``operators``  - DataFrame -> DataFrame steps (windows, gap filling, promotions,
  forecasting, table changes, extraction, image features).
* ``sources``    - readers for the landed tables and payload parsing.
* ``plans``      - whole jobs that read a folder of tables and return results.
* ``streaming``  - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
