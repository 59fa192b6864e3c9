"""Ranked item analytics over deduplicated camera detections, built on Spark SQL.

The package keeps the earliest copy of every detection, drops detections from
locations the dimension does not list, counts what remains per location and
item, and ranks the items of each location. Every step is a lazy
``DataFrame -> DataFrame`` function so that Catalyst plans the whole job at once.

Sub-packages:

* ``sources``   - Parquet readers with column checks, feed decoding, sinks.
* ``functions`` - column expressions (orderings, UTC dates, salts, JSON checks).
* ``operators`` - generic operators: dedup, counts, joins, ranking.
* ``plans``     - the detection jobs and reports built from the operators.
* ``streaming`` - Structured Streaming jobs over the detection log.
"""

__version__ = "0.1.0"
