"""storyhook: link social posts to the news events they cite, on Apache Spark.

The library builds an event catalog from the tab-separated event and mention
feeds, matches the links in posts against that catalog within a one-week
lookback, and serves lookups, timelines and reports over the result. Every job
is a composition of DataFrame transforms; the same transforms run in batch and
in Structured Streaming.

Layout:

* ``functions``  column expressions (time parsing, spans, keywords, records)
* ``sources``    readers and writers: raw feed lines, posts, topics, stores
* ``operators``  DataFrame -> DataFrame building blocks (rollups, matching, views)
* ``plans``      whole jobs: each takes a session and a folder of input tables
* ``streaming``  Structured Streaming jobs over file or Kafka sources
"""

__version__ = "0.1.0"
