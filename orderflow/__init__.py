"""orderflow: commerce event analytics on Apache Spark.

The library reads a log of commerce events (product views, orders, payments,
shipments and poison markers, each a JSON record of a topic), routes them by
type, pairs views with the orders that follow them, diverts poison records to a
dead-letter topic and reports on topics, payloads and streaming progress.

Every transformation is a plain function from DataFrames to a DataFrame, so the
same code runs over a bounded table and over a Structured Streaming source.
Sources, sinks, triggers and checkpoints stay at the edges (``sources`` and
``streaming``); ``plans`` holds ready-made jobs that take a folder of tables.
"""

__version__ = "0.1.0"
