"""Engagement and retention against results worked out by hand. All rows are made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest

from cinestar.operators import clean, engagement
from tests.fixture_data import JAN_15, M, movies_df, ratings_df

JANUARY, MARCH = dt.date(2003, 1, 1), dt.date(2003, 3, 1)


@pytest.fixture(scope="module")
def ratings(spark):
    """In January users 1 (a repeated row) and 2 rate; in March user 1, user 3 (an unknown movie) and a nameless one."""
    rows = [(1, 1, JAN_15), (1, 1, JAN_15), (2, 2, JAN_15), (3, 99, M), (None, 2, M), (1, 2, M)]
    return clean.clean_ratings(ratings_df(spark, [(u, m, Decimal("4.0"), t) for u, m, t in rows]))


def test_engagement_beside_the_top_genre(spark, ratings):
    movies = clean.clean_movies(movies_df(spark, [(1, "One (2000)", "Drama|Comedy"), (2, "Two (2001)", "Drama")]))
    got = sorted(map(tuple, engagement.user_engagement(ratings, movies).collect()))
    assert got == [(JANUARY, 2, 2, 0, 1.5, "Drama", 0.6), (MARCH, 2, 1, 1, 1.0, "Drama", 1.0)]


def test_users_belong_to_the_month_they_began_in(ratings):
    got = sorted(map(tuple, engagement.cohort_retention(ratings).collect()))
    assert got == [(JANUARY, 0, 2, 2), (JANUARY, 2, 1, 2), (MARCH, 0, 1, 1)]
    assert engagement.cohort_retention(ratings.limit(0)).count() == 0
