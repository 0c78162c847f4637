import datetime as dt
import io
import zipfile
from decimal import Decimal

import pytest

from cinestar import jobs, schemas
from cinestar.operators import clean, monthly
from cinestar.streaming import jobs as streams
from tests.fixture_data import RATINGS, movies_df, ratings_df


def _land(spark, folder, name, rows):
    ratings_df(spark, rows).coalesce(1).write.parquet(f"{folder}/{name}")


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_ingest_resumes_without_loss_or_repeats(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    _land(spark, landing, "part1", RATINGS[:20])

    def stream():
        return streams.file_stream(spark, f"{landing}/*", schemas.STAGING_RATINGS)

    streams.ingest_ratings(stream(), out)
    # A restart with nothing new adds nothing.
    streams.ingest_ratings(stream(), out)
    _land(spark, landing, "part2", RATINGS[20:])
    fact, quarantined = streams.ingest_ratings(stream(), out)
    everything = ratings_df(spark)
    assert _sorted(fact) == _sorted(clean.clean_ratings(everything))
    assert _sorted(quarantined) == _sorted(clean.rejected_ratings(everything))


def test_batch_replayed_after_a_stop_counts_once(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    movies = clean.clean_movies(movies_df(spark))

    def stream():
        return streams.file_stream(spark, f"{landing}/*", schemas.STAGING_RATINGS)

    _land(spark, landing, "a", RATINGS[:30])
    streams.monthly_movie_stats(stream(), movies, out)
    streams.ingest_ratings(stream(), out)
    _land(spark, landing, "b", RATINGS[30:])
    streams.monthly_movie_stats(stream(), movies, out)
    streams.ingest_ratings(stream(), out)
    # A stop after the output but before the record of its completion: Spark runs the last batch again.
    for name in ("monthly_movie_stats", "fact"):
        commits = tmp_path / "out/checkpoints" / name / "commits"
        last = max(int(f.name) for f in commits.iterdir() if f.name.isdigit())
        for file in (f"{last}", f".{last}.crc"):
            (commits / file).unlink()
    assert _sorted(streams.monthly_movie_stats(stream(), movies, out)) == _sorted(monthly.monthly_movie_stats(clean.clean_ratings(ratings_df(spark)), movies))
    assert _sorted(streams.ingest_ratings(stream(), out)[0]) == _sorted(clean.clean_ratings(ratings_df(spark)))


def test_malformed_archive_adds_nothing(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")

    def land(name, ratings):  # made-up deliveries
        content = io.BytesIO()
        with zipfile.ZipFile(content, "w") as z:
            z.writestr("drop/movies.csv", f"movieId,title,genres\n1,{name},Drama\n")
            z.writestr("drop/ratings.csv", "u,m,r,t\n" + ratings)
        row = (name, dt.datetime(2003, 1, 1), 1, bytearray(content.getvalue()))
        spark.createDataFrame([row], streams.ARCHIVE_SCHEMA).coalesce(1).write.parquet(f"{landing}/{name}")

    def run():
        return streams.ingest_archives(streams.file_stream(spark, f"{landing}/*", streams.ARCHIVE_SCHEMA), out)

    land("good", "1,2,3.25,4\n,,,\n")
    ratings, movies = run()
    want = [("good", 1, 2, Decimal("3.3"), 4), ("good", None, None, None, None)]
    assert _sorted(ratings) == sorted(want, key=str) and _sorted(movies) == [("good", 1, "good", "Drama")]
    land("bad", "1,2,3.0,4\n1,2\n")
    with pytest.raises(Exception, match="bad line 3: expected 4 fields"):
        run()
    assert spark.read.parquet(f"{out}/staging").select("path").distinct().collect() == [("good",)]


def test_late_rows_update_their_month(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    movies = clean.clean_movies(movies_df(spark))

    def stream():
        return streams.file_stream(spark, f"{landing}/*", schemas.STAGING_RATINGS)

    _land(spark, landing, "a", RATINGS)
    streams.monthly_movie_stats(stream(), movies, out)
    late = [(11, 3, Decimal("1.0"), 1042632000)]  # January 2003, arriving after March
    _land(spark, landing, "b", late)
    got = streams.monthly_movie_stats(stream(), movies, out)
    expected = monthly.monthly_movie_stats(clean.clean_ratings(ratings_df(spark, RATINGS + late)), movies)
    assert _sorted(got) == _sorted(expected)
    jan = [r for r in got.collect() if r.month == dt.date(2003, 1, 1)]
    assert sorted(r.movie_id for r in jan) == [1, 3]


@pytest.mark.parametrize("job", [jobs.stream_ratings_ingest, jobs.stream_monthly_movie_stats, jobs.stream_monthly_genre_counts, jobs.stream_late_rating_alerts, jobs.stream_archive_ingest])
def test_tables_may_be_files_or_folders(spark, data_dir, tmp_path, job):
    files = f"{data_dir}/sf0.001"
    for name in ("movies", "ratings", "source_archives", "report_cursor"):
        spark.read.parquet(f"{files}/{name}.parquet").repartition(2).write.parquet(str(tmp_path / f"in/{name}.parquet"))
    rows = job(spark, files, out=str(tmp_path / "a")).count()
    assert rows == job(spark, str(tmp_path / "in"), out=str(tmp_path / "b")).count() > 0


def test_part_files_that_land_later_are_read_once(spark, tmp_path):
    table, out = str(tmp_path / "in/ratings.parquet"), str(tmp_path / "out")
    ratings_df(spark, RATINGS[:20]).write.parquet(table)
    first = jobs.stream_ratings_ingest(spark, str(tmp_path / "in"), out=out).count()
    assert first == jobs.stream_ratings_ingest(spark, str(tmp_path / "in"), out=out).count()
    ratings_df(spark, RATINGS[20:]).write.mode("append").parquet(table)
    got = jobs.stream_ratings_ingest(spark, str(tmp_path / "in"), out=out)
    assert _sorted(got) == _sorted(clean.clean_ratings(ratings_df(spark)))
