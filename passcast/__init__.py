"""passcast: a Spark-native engine for matching predicted satellite passes over
places with the hourly weather forecast for the same place and hour.

The package is organised by role:

* ``sources``   - readers for the location list, work messages, landed files
                  and the raw input tables;
* ``functions`` - column expressions shared by every job (strict number
                  parsing, local time rendering, landing keys, JSON helpers);
* ``operators`` - DataFrame-to-DataFrame jobs: response validation, winner
                  selection, flattening, the hour-bucket join, data checks,
                  log analytics and reports;
* ``sinks``     - writers: JSON landing, partitioned Parquet tables, the
                  catalog, daily loads and backfills;
* ``streaming`` - Structured Streaming ingestion and alarms;
* ``plans``     - ready-made queries that take a folder of input tables.
"""

__version__ = "0.1.0"
