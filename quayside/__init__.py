"""quayside: land raw files, publish clean date-partitioned tables, keep them tidy.

Every operator is a plain function over Spark DataFrames. The modules are:

- ``quayside.sources``: recursive file scans, landed JSON Lines parsing, file listings.
- ``quayside.functions``: column expressions (UTC calendar parts, text folding, levels).
- ``quayside.operators``: table operators (transform, sinks, maintenance, run history,
  alerts, logs, profiling, approximate statistics, learning).
- ``quayside.plans``: composed jobs that read named tables from a folder and return a
  DataFrame, one per published query.
- ``quayside.streaming``: the same rules as Structured Streaming queries.
"""

__version__ = "0.1.0"
