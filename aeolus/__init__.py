"""aeolus: weather-station analytics on Spark.

The package turns logged station observations and landed outside feeds into
reports, features and forecasts, for many stations and their whole history.

Layout:

* ``functions`` - column expressions: unit conversion, rounding, compass
  labels, rating scales, station time zones.
* ``sources`` - declared-schema readers for the archive, the station registry
  and the landed feed and forecast documents.
* ``operators`` - DataFrame-to-DataFrame building blocks (weekly rollups,
  trailing summaries, feed normalisers, features, models).
* ``plans`` - named jobs over a folder of tables; each takes
  ``(spark, data_dir, **params)`` and returns a DataFrame.
* ``streaming`` - Structured Streaming versions of the live jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
