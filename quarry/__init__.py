"""quarry: DataFrame jobs for account, sales, text, review, graph, stream and census data.

The package is a set of functions from DataFrames (or table folders) to DataFrames.
Every heavy step is a Spark plan: scans, joins, aggregations, windows and streams,
planned by Catalyst and executed by the cluster.

Layout
------
functions/  column expressions (tokenizing, word lengths, date slices, ratios)
sources/    readers and writers for text, delimited, JSON and key/value data
operators/  reusable relational, text-retrieval, graph, sketch and ML operators
plans/      whole jobs and named queries over a folder of tables
streaming/  Structured Streaming sources, stateful aggregates and sinks
"""

__version__ = "0.1.0"
