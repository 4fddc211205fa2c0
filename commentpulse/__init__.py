"""commentpulse: audience-reaction analytics for video comments on Spark.

The package follows comments from the moment a poller snapshots a video's
comment page to the dashboards that moderators read:

* ``sources``    table, topic and file readers and writers, and the comment store
* ``functions``  column expressions: JSON records, time parsing, text terms, lexicon scoring
* ``operators``  DataFrame -> DataFrame building blocks (catalog, cursor, panels, reports)
* ``models``     trained MLlib text models and batched scoring with a supplied model
* ``streaming``  Structured Streaming jobs built from the same operators
* ``plans``      named end-to-end jobs that read a folder of tables and return a result

Everything is expressed with DataFrames, Spark SQL, MLlib and Structured
Streaming; Python runs on executors only where a caller supplies a model or a
per-key cursor must be kept across micro-batches.
"""

__all__ = ["session", "schemas"]
