"""Deliveries, plain CSV files and the tables kept between runs, over made-up rows."""

import datetime as dt
import io
import zipfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cinestar import jobs
from cinestar.operators import quality
from cinestar.plans import deliveries
from cinestar.sources import archives
from tests.fixture_data import APRIL_1, M, RATINGS, movies_df, ratings_df

NOW = dt.datetime(2003, 6, 10, tzinfo=dt.timezone.utc)
MOVIES_CSV = 'movieId,title,genres\n6,"Late, but\nhere",Horror\n20,NA,Drama\n21,"New ""one""",Drama\n'
RATINGS_CSV = f"u,m,r,t\n1,6,4,{APRIL_1 + 5}\n2,20,4,{APRIL_1 + 40 * 86400}\n3,99,5.0,{M}\n"


def archive(**members):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        for name, text in members.items():
            z.writestr(f"drop/{name}.csv", text)
    return bytearray(out.getvalue())


def write_tables(spark, root, contents):
    movies_df(spark).write.mode("overwrite").parquet(f"{root}/movies.parquet")
    ratings_df(spark).write.mode("overwrite").parquet(f"{root}/ratings.parquet")
    write_archives(spark, root, contents)
    cursor = [("monthly_report_cursor", "2003-02", dt.datetime(2003, 3, 1)), ("other", "x", dt.datetime(2003, 3, 1))]
    spark.createDataFrame(cursor, "state_key string, cursor_month string, updated_at timestamp").write.mode("overwrite").parquet(f"{root}/report_cursor.parquet")


def write_archives(spark, root, contents):
    rows = [(f"a{i}", NOW, len(c), c) for i, c in enumerate(contents)]
    spark.createDataFrame(rows, "path string, modification_time timestamp, length long, content binary").write.mode("overwrite").parquet(f"{root}/source_archives.parquet")


@pytest.fixture
def root(spark, tmp_path):
    write_tables(spark, tmp_path, [archive(movies=MOVIES_CSV, ratings=RATINGS_CSV)])
    return str(tmp_path)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_many_deliveries_are_merged(spark, root, monkeypatch):
    monkeypatch.setattr(deliveries, "MOST_PARTS", 1)
    wh = jobs.published_warehouse(spark, root, f"{root}/out")
    contents, parts = [], []
    for user in (1, 2, 3):
        contents.append(archive(ratings=f"u,m,r,t\n{user},1,3.0,{M}\n"))
        write_archives(spark, root, contents)
        assert deliveries.add_deliveries(wh, jobs.tables.source_archives(spark, root)) == 1
        parts.append(len(wh.parts()))
    assert parts == [2, 1, 2]
    assert wh.fact().count() == 39 + 3 and wh.table(deliveries.LEDGER).count() == 3


def test_no_archives_change_no_month(spark, root):
    write_archives(spark, root, [])
    assert jobs.delivery_report_refresh(spark, root, NOW).count() == 0


def test_members_are_read_in_blocks():
    text = b"".join(b"%d,%s\n" % (i, b"x" * (i % 90)) for i in range(5000)) + b"no line end"

    class Source(io.BytesIO):
        def read(self, size):
            assert size == 1000
            return super().read(size)

    pieces = list(archives._chunks(Source(text), 1000))
    assert b"".join(p for _, _, p in pieces) == text and max(len(p) for _, _, p in pieces) < 1100
    assert all(text[: text.index(p)].count(b"\n") == first for _, first, p in pieces[:40])
    assert list(archives._chunks(io.BytesIO(b"long" * 900), 1000)) == [(0, 0, b"long" * 900)]


def test_added_reports_cover_every_month(spark, root):
    found = jobs.report_set_backfill(spark, root, NOW, out=f"{root}/set").collect()
    star = {(r["report_month"].month, r["rank"]): r["line"] for r in found if r["report"] == "ratings_by_star"}
    assert star[1, 1] == "1.0,1" and star[4, 1] == "5.0,1" and {m for m, _ in star} == {1, 3, 4}
    march = {}
    for _, _, rating, at in RATINGS:
        if at and rating is not None and 0.5 <= rating <= 5 and at != APRIL_1 and at > 1046000000:
            march[rating] = march.get(rating, 0) + 1
    assert [star[3, i + 1] for i in range(len(march))] == [f"{r},{n}" for r, n in sorted(march.items())]
    with open(f"{root}/set/ratings_by_star_2003-04-01.csv") as file:
        assert file.read() == "rating,num_ratings\n5.0,1\n"
    with open(f"{root}/set/ratings_by_star_2003-02-01.csv") as file:
        assert file.read() == "\n"
    for job in (jobs.next_month_report, jobs.cursor_catch_up):
        job(spark, root, NOW, f"{root}/{job.__name__}", [jobs.named_reports.RATINGS_BY_STAR])
        with open(f"{root}/{job.__name__}/ratings_by_star_2003-03-01.csv") as file:
            assert len(file.readlines()) == 1 + len(march)


def test_report_files_are_listed(spark, root):
    found = jobs.monthly_report_files(spark, root, NOW).collect()
    assert len({r["path"] for r in found}) == len(found) == 5 * 4
    for r in found:
        with open(r["path"], "rb") as file:
            content = file.read()
        assert len(content) == r["bytes"] and r["path"].endswith(f"/{r['report']}_{r['report_month']}.csv")
        assert content == b"\n" if not r["row_count"] else content.count(b"\n") >= r["row_count"] + 1


def test_defaults_go_on_where_the_last_run_stopped(spark, root):
    months = [jobs.next_month_report(spark, root, NOW).first() for _ in range(2)]
    assert [m["report_month"] for m in months] == [dt.date(2003, 3, 1), dt.date(2003, 4, 1)]
    first, second = (jobs.clean_ratings(spark, root) for _ in range(2))
    assert rows_of(first) == rows_of(second) and first.inputFiles()[0] != second.inputFiles()[0]
    assert jobs.clean_movies(spark, root).count() == 7


def test_history_of_one_movie(spark, root):
    master = jobs.reporting_master(spark, root)
    for movie in (1, 6, 8, 1000):
        assert rows_of(jobs.movie_rating_history(spark, root, movie)) == rows_of(master.where(F.col("movie_id") == movie).select("movie_id", "title", "user_id", "rating", "rating_time"))
    assert jobs.movie_rating_history(spark, root, 1).count() == 9


def test_months_before_the_first_rating(spark, root):
    assert jobs.report_month_calendar(spark, root, dt.datetime(1994, 1, 15)).count() == 0
    assert jobs.report_backfill(spark, root, dt.datetime(1994, 1, 15), f"{root}/none").count() == 0


@pytest.mark.parametrize("ids, right", [([], True), ([2, 1, 3], True), ([1, 1, 3], False), ([1, 2, 4], False), ([1, 2, None], False), ([0, 1, 2], False)])
def test_dense_ids(spark, ids, right):
    df = spark.createDataFrame([(i,) for i in ids], "id long")
    if right:
        quality.require_dense_ids(df, "id", "t")
    else:
        with pytest.raises(quality.KeyViolationError):
            quality.require_dense_ids(df, "id", "t")
