import datetime as dt
from decimal import Decimal

from cinestar.operators import clean
from cinestar.operators.reports import TOP_GENRES
from cinestar.plans.stale_reports import refresh_stale_reports
from tests.fixture_data import APRIL_1, JAN_15, M, RATINGS, movies_df, ratings_df

JUNE = dt.date(2003, 6, 1)


def test_changed_months_are_found_and_reported_again(spark, tmp_path):
    movies = clean.clean_movies(movies_df(spark))

    def run(rows, before=JUNE):
        ratings = clean.clean_ratings(ratings_df(spark, rows).repartition(3))
        return sorted(tuple(r) for r in refresh_stale_reports(ratings, movies, before, str(tmp_path)).collect())

    jan, march, april = (dt.date(2003, m, 1) for m in (1, 3, 4))
    assert run(RATINGS) == [(jan, 0, 1), (march, 0, 32), (april, 0, 1)]
    assert run(RATINGS[::-1]) == []
    # Other users, other times of the month and ratings of unknown movies change nothing.
    assert run([(1, m, r, t + 60 if t == M else t) for _, m, r, t in RATINGS] + [(1, 99, Decimal("1.0"), M)]) == []
    # Two stars swapped between movies keep the month's count and sum; a removed month counts as well.
    swapped = [(u, m, {(3, M - 1252800): Decimal("2.0"), (7, M): Decimal("3.0")}.get((m, t), r), t) for u, m, r, t in RATINGS if t != JAN_15]
    assert run(swapped) == [(jan, 1, 0), (march, 32, 32)]
    assert (tmp_path / f"{TOP_GENRES}_2003-01-01.csv").read_bytes() == b"\n"
    assert run([*swapped, (5, 1, Decimal("2.0"), APRIL_1 + 90 * 86400)]) == []  # July isn't complete
