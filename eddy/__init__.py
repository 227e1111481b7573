"""eddy: stream analytics for text lines and JSON order messages on Spark.

The package counts words per micro-batch, parses and filters JSON messages,
counts them over tumbling and sliding windows, and keeps the results in
tables and views that SQL can read while data arrives. Every operator is a
DataFrame transform, so the same logic runs on stored tables (landed Kafka
records, received socket lines) and on Structured Streaming sources.

Layout:

* ``eddy.functions``  column expressions: tokens, UTF-8 decoding, lenient JSON.
* ``eddy.sources``    Kafka, socket and landed-table readers.
* ``eddy.operators``  DataFrame -> DataFrame transforms (windows, words, offsets, sketches).
* ``eddy.plans``      whole queries over a folder of tables.
* ``eddy.streaming``  Structured Streaming jobs with checkpoints and table sinks.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
