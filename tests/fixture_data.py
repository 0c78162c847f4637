"""A small hand-built catalog and rating set covering the edge cases of cleaning and the reports.

All rows are made up for the tests. ``M`` is 2003-03-15 12:00:00 UTC.
"""

from decimal import Decimal

from cinestar import schemas

M = 1047729600
MARCH_1 = 1046476800
APRIL_1 = 1049155200
JAN_15 = 1042632000

MOVIES = [
    (1, "  Alpha, The (1994)  ", "Crime|Drama"),
    (2, "Béta (2001)", "Comedy"),
    (3, "Twin (1990)", "Drama|Drama"),
    (4, "Twin (1990)", "Action"),
    (5, 'Say "Hi"', "(none)"),
    (6, None, "Horror"),
    (None, "No Id (1999)", "Horror"),
    (7, "No Genre (2000)", None),
    (8, "Never Rated (2010)", "Western"),
]


def _d(x):
    return None if x is None else Decimal(x)


def _ratings():
    rows = []
    rows += [(u, 1, "4.0", M) for u in range(1, 7)]
    rows += [(u, 1, "4.5", M) for u in (7, 8)]
    rows += [(u, 2, "5.0", M) for u in range(1, 5)]
    rows += [(5, 2, "5.0", APRIL_1)]
    rows += [(u, 3, "3.0", MARCH_1) for u in range(1, 6)]
    rows += [(u, 4, "3.0", APRIL_1 - 1) for u in range(1, 6)]
    rows += [(1, 5, "0.5", M)] * 5
    rows += [(u, 6, "5.0", M) for u in range(1, 6)]
    rows += [(u, 7, "2.0", M) for u in range(1, 6)]
    rows += [(9, 1, "1.0", JAN_15)]
    rows += [(10, 1, "0.0", M), (10, 1, "5.5", M), (10, 1, None, M)]
    rows += [(10, 1, "4.0", None)]
    return [(u, m, _d(r), t) for u, m, r, t in rows]


RATINGS = _ratings()


def movies_df(spark, rows=None):
    return spark.createDataFrame(rows if rows is not None else MOVIES, schemas.STAGING_MOVIES)


def ratings_df(spark, rows=None, partitions=None):
    df = spark.createDataFrame(rows if rows is not None else RATINGS, schemas.STAGING_RATINGS)
    return df.repartition(partitions) if partitions else df
