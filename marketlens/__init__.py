"""Market-data analytics on Spark.

The library turns landed quote-feed records into ticks, gates them by each
market's local session, computes sliding-window price statistics, flags
z-score anomalies, and merges the verdicts into a stored scored-tick table,
in batch or as a Structured Streaming job. It also checks, parses, cleans and
loads yearly economic-indicator API responses.

Every operator is a function from DataFrames to a DataFrame built from
built-in Spark SQL expressions, so Catalyst keeps the work in whole-stage
code generation and pushes projections down to the scans.

Sub-packages:

* ``functions``  Column expressions (time conversion, scoring, formatting).
* ``sources``    Readers: landed tables, quote envelopes, indicator bodies,
                 the market calendar.
* ``operators``  DataFrame operators: windows, scoring, dedup, sessions,
                 indicator labelling, keyed merge.
* ``sinks``      Writers: append, keyed upsert, audit, message publishing.
* ``plans``      End-to-end jobs over a folder of landed tables.
* ``streaming``  The same jobs as Structured Streaming queries.
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
