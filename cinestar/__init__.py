"""cinestar: a movie-ratings warehouse and its reports, written as Spark DataFrame jobs.

Raw catalog and rating tables are cleaned, validated, modelled as a star schema
(movie, user and date dimensions around a rating fact, plus a flat reporting
table) and ranked per date window: the best and worst rated movies and the most
and least rated genres. Windows can be given explicitly, chosen from a saved
month cursor, or covered for all of history in one pass.

Every operator is a plain ``DataFrame -> DataFrame`` function; reads and writes
sit at the edges (``sources``, ``sinks``), whole jobs live in ``plans`` and
``streaming``, and ``jobs`` exposes each job as ``fn(spark, root)`` over a
folder of input tables.
"""

__all__ = ["session", "schemas", "functions", "sources", "sinks", "operators", "plans", "streaming", "jobs"]
