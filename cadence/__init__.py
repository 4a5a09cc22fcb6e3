"""cadence: a Spark-native warehouse for music-streaming events.

Raw topic messages are decoded into typed events, landed in a partitioned
lake or a catalog table, loaded incrementally into staging tables and
modelled into a star schema (type-2 user history, catalogue dimensions,
a point-in-time fact table and a wide reporting view).  Table maintenance
(compaction and snapshot retention) runs as ordinary Spark jobs.

Every operator is a function from DataFrames to DataFrames, so the same
code serves batch jobs and Structured Streaming queries.
"""

__version__ = "0.1.0"
