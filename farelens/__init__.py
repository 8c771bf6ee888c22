"""farelens: fare-quote analytics on Spark.

The package turns landed fare-service answers into a tidy quote table, profiles
it, enriches it with airport distances read from landed web pages, and fits and
compares price models with Spark ML.  Every operator is a function from
DataFrame to DataFrame (or Column to Column); the ``plans`` package strings them
into the jobs a data team runs, each taking a session and a folder of tables.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "models"]
