"""Access-log and event-stream analytics on PySpark.

The package turns raw web-server log lines into a clean, city-enriched access
table partitioned by day, ranks videos by views, by city and by traffic, and
publishes daily reports so that a rerun replaces a day instead of duplicating
it.  Around that pipeline it offers table work (file, catalog and JDBC input and
output, filters, joins, aggregations, ranking and user functions) and
Structured Streaming jobs over device readings, text lines and broker records.

Layout:

* ``functions``  column expressions (splitting, integer guards, IPv4, log time)
* ``operators``  DataFrame -> DataFrame transforms (log parsing, IP ranges,
  reports, relational helpers, user functions)
* ``sources``    readers and writers (text trees, delimited and JSON records,
  partitioned Parquet, catalog tables, JDBC, format conversion)
* ``plans``      jobs over a folder of input tables, one function per job
* ``streaming``  Structured Streaming jobs
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
