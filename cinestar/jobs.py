"""Every job as ``fn(spark, root, ...)`` over a folder of input tables.

``root`` holds ``movies``, ``ratings``, ``source_archives``, ``report_requests``
and ``report_cursor`` as ``{root}/{name}.parquet``. Jobs that write (tables,
report files, cursor state) keep a folder of their own for each ``root`` under the
session's shared checkpoint folder, unless an output folder is given; a later run
replaces what an earlier one wrote and goes on from its cursor. Window and clock
parameters have fixed defaults.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestar import session
from cinestar.operators import clean, model, monthly, profiles, quality, reports
from cinestar.functions.periods import plus_one_month
from cinestar.functions.ratings import to_date
from cinestar.plans import named_reports, report_runs, schedule, warehouse
from cinestar.sinks.tables import replace_table, write_month_layout, write_table
from cinestar.sources import tables

# Default report window (a full year) and reporting clock for the month-walking
# jobs (mid-January 2024, so history runs through December 2023).
DEFAULT_START = dt.date(2015, 1, 1)
DEFAULT_END = dt.date(2016, 1, 1)
DEFAULT_NOW = dt.datetime(2024, 1, 15, tzinfo=dt.timezone.utc)


def _out(spark: SparkSession, root: str, name: str, out: str | None) -> str:
    return out or session.home_dir(spark, root, name)


class Inputs:
    """Clean layers computed straight from the raw tables of ``root``.

    ``movies(checked=True)`` first checks the movie key (a movie id held by
    two kept rows fails the job), as the catalog and dimension builds do.
    Reports and profiles join the clean catalog as it is.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = session.configure(spark)
        self.root = root
        self._movies_checked = False

    def staged_movies(self) -> DataFrame:
        return tables.staging_movies(self.spark, self.root)

    def staged_ratings(self, start=None, end=None) -> DataFrame:
        staged = tables.staging_ratings(self.spark, self.root)
        if start is not None:
            staged = reports.staged_in_window(staged, start, end)
        return staged

    def movies(self, checked: bool = True) -> DataFrame:
        """The clean catalog. Unless only the presence of an id matters, a repeated id raises."""
        movies = clean.clean_movies(self.staged_movies())
        if checked and not self._movies_checked:
            quality.require_key(movies, ["movie_id"], "clean_movies")
            self._movies_checked = True
        return movies

    def ratings(self, start=None, end=None) -> DataFrame:
        return clean.clean_ratings(self.staged_ratings(start, end))


def clean_movies(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Clean catalog: rows with an id and title, titles trimmed of spaces; fails on a shared id.

    Written to ``clean_movies`` in place of the last one.
    """
    movies = Inputs(spark, root).movies(checked=True)
    return replace_table(spark, f"{_out(spark, root, 'clean', out)}/clean_movies", lambda path: write_table(movies, path))


def clean_ratings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Clean ratings: valid star value and time, epoch seconds as a timestamp.

    Written to ``clean_ratings`` in place of the last one, by month and movie.
    """
    ratings = Inputs(spark, root).ratings()
    written = replace_table(spark, f"{_out(spark, root, 'clean', out)}/clean_ratings", lambda path: write_month_layout(ratings, path))
    return written.drop("rating_month")


def published_warehouse(spark: SparkSession, root: str, out: str | None = None) -> warehouse.Warehouse:
    """The warehouse of the tables in ``root``, built first if there is none or its input files have changed."""
    wh = warehouse.Warehouse(spark, _out(spark, root, "warehouse", out))
    i = Inputs(spark, root)
    source = warehouse.input_fingerprint(*[spark.read.parquet(tables.table_path(root, t)) for t in ("movies", "ratings")])
    if wh.built_from() != source:
        warehouse.refresh_warehouse(spark, i.staged_movies(), i.staged_ratings(), wh.root, source)
    return wh


def top_10_movies_by_avg_rating(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Ten best-rated movies with at least five ratings in ``[start, end)``."""
    i = Inputs(spark, root)
    return reports.top_movies(i.ratings(start, end), i.movies())


def least_10_movies_by_avg_rating(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Ten worst-rated movies with at least five ratings in ``[start, end)``."""
    i = Inputs(spark, root)
    return reports.least_movies(i.ratings(start, end), i.movies())


def top_5_genres_by_ratings(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Five genres with the most ratings in ``[start, end)``."""
    i = Inputs(spark, root)
    return reports.top_genres(i.ratings(start, end), i.movies())


def least_5_genres_by_ratings(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Five genres with the fewest (but some) ratings in ``[start, end)``."""
    i = Inputs(spark, root)
    return reports.least_genres(i.ratings(start, end), i.movies())


def movie_rating_stats(
    spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END, min_count: int = reports.MIN_COUNT
) -> DataFrame:
    """Per-movie count, sum and rounded mean in ``[start, end)`` for movies with ``min_count`` ratings."""
    i = Inputs(spark, root)
    return reports.movie_rating_stats(i.ratings(start, end), i.movies(), min_count)


def genre_rating_counts(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Ratings per genre token in ``[start, end)``."""
    i = Inputs(spark, root)
    return reports.genre_rating_counts(i.ratings(start, end), i.movies())


def top_movies_per_genre(
    spark: SparkSession,
    root: str,
    start=DEFAULT_START,
    end=DEFAULT_END,
    k: int = reports.MOVIE_K,
    min_count: int = reports.MIN_COUNT,
) -> DataFrame:
    """Per genre, the ``k`` best-rated movies with ``min_count`` ratings in ``[start, end)``."""
    i = Inputs(spark, root)
    return reports.top_movies_per_genre(i.ratings(start, end), i.movies(), k, min_count)


# ---------------------------------------------------------------- star model

def _fact_layout(i: Inputs) -> DataFrame:
    """Build the fact from the clean ratings, store it by month, and read it back (with ``rating_month``)."""
    fact = model.fact_ratings(i.ratings())

    def write(path: str) -> None:
        write_month_layout(fact, path, tie_cols=["rating_id"])
        quality.require_dense_ids(i.spark.read.parquet(path), "rating_id", "fact_ratings")

    return replace_table(i.spark, session.home_dir(i.spark, i.root, "star") + "/fact_ratings", write)


def dim_movie(spark: SparkSession, root: str) -> DataFrame:
    """Movie dimension: every clean movie, rated or not; fails on a shared movie id."""
    i = Inputs(spark, root)
    dim = model.dim_movie(i.movies(checked=True))
    quality.require_key(dim, ["movie_id"], "dim_movie")
    return dim


def dim_user(spark: SparkSession, root: str) -> DataFrame:
    """User dimension: every user with a clean rating; fails on a NULL user id."""
    dim = model.dim_user(Inputs(spark, root).ratings())
    quality.require_empty(quality.null_violations(dim, "user_id"), "primary key dim_user(user_id)")
    return dim


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    """Date dimension over the observed rating dates; checks date_id as key and date as unique."""
    dim = model.dim_date(Inputs(spark, root).ratings())
    quality.require_key(dim, ["date_id"], "dim_date")
    quality.require_unique(dim, "date", "dim_date")
    return dim


def fact_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Rating fact with dense ids 1..N, stored partitioned by rating month."""
    return _fact_layout(Inputs(spark, root)).select("rating_id", "user_id", "movie_id", "rating", "rating_time")


def reporting_master(spark: SparkSession, root: str) -> DataFrame:
    """Flat reporting table: fact ratings of known movies with title, genres and release year."""
    i = Inputs(spark, root)
    movies = i.movies()
    fact = _fact_layout(i)
    written = replace_table(spark, session.home_dir(spark, root, "star") + "/reporting_master", lambda path: warehouse.write_reporting_master(fact, movies, path))
    return written.select(
        "rating_id", "user_id", "rating", "rating_time", "movie_id", "title", "genres", "release_year"
    )


def movie_genre_tokens(spark: SparkSession, root: str) -> DataFrame:
    """One row per genre token of each clean movie, with its 1-based position."""
    return model.movie_genre_tokens(Inputs(spark, root).movies(checked=False))


def movie_release_years(spark: SparkSession, root: str) -> DataFrame:
    """Release year of each clean movie from a trailing '(YYYY)' in its title."""
    return model.movie_release_years(Inputs(spark, root).movies(checked=False))


def primary_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Key values that would fail the build: clean movies on movie_id, the user dimension on user_id."""
    i = Inputs(spark, root)
    movies = clean.clean_movies(i.staged_movies())
    users = model.dim_user(i.ratings())
    parts = []
    for name, df, key in (("clean_movies", movies, "movie_id"), ("dim_user", users, "user_id")):
        parts.append(
            quality.key_violations(df, [key]).select(
                F.lit(name).alias("table_name"), F.col(key).cast("string").alias("key_value"), "occurrences"
            )
        )
    return parts[0].unionByName(parts[1])


def unique_violations(spark: SparkSession, root: str) -> DataFrame:
    """Dates held by more than one row of the date dimension (empty for a correct build)."""
    return quality.unique_violations(model.dim_date(Inputs(spark, root).ratings()), "date").select("date", "occurrences")


def dimension_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the movie, user and date dimensions."""
    i = Inputs(spark, root)
    ratings = i.ratings()
    users = model.dim_user(ratings)
    quality.require_empty(quality.null_violations(users, "user_id"), "primary key dim_user(user_id)")
    return profiles.dimension_row_counts(model.dim_movie(i.movies(checked=True)), users, model.dim_date(ratings))


def fact_month_layout(spark: SparkSession, root: str) -> DataFrame:
    """Store the fact by rating month, sorted by movie; return the rows stored per month."""
    stored = _fact_layout(Inputs(spark, root))
    return stored.groupBy("rating_month").agg(F.count(F.lit(1)).alias("row_count"))


def fact_window_scan(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Fact rows of ``[start, end)`` of the published warehouse, reading only the months the window overlaps."""
    return reports.in_window(published_warehouse(spark, root).fact(), start, end).select("rating_id", "user_id", "movie_id", "rating", "rating_time")


def earliest_rating(spark: SparkSession, root: str) -> DataFrame:
    """Earliest clean rating time (1995-01-01 when there is none) and its month."""
    return schedule.earliest_rating(Inputs(spark, root).ratings())


# ------------------------------------------------------------- monthly views

def monthly_movie_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per month and clean movie: count, exact sum and rounded mean of its ratings."""
    i = Inputs(spark, root)
    return monthly.monthly_movie_stats(i.ratings(), i.movies(checked=False))


def monthly_genre_trend(spark: SparkSession, root: str) -> DataFrame:
    """Ratings per genre per month over all history."""
    i = Inputs(spark, root)
    return monthly.monthly_genre_trend(i.ratings(), i.movies())


def monthly_rating_volume(spark: SparkSession, root: str) -> DataFrame:
    """Per month: ratings, distinct users and movies, rounded mean rating."""
    return monthly.monthly_rating_volume(Inputs(spark, root).ratings())


def rating_value_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Per month and stored rating value, how often it was given."""
    return monthly.rating_value_distribution(Inputs(spark, root).ratings())


def report_month_calendar(spark: SparkSession, root: str, now=DEFAULT_NOW) -> DataFrame:
    """Every month the scheduled reports cover, with its data volume, empty months included."""
    i = Inputs(spark, root)
    ratings = i.ratings()
    first, last = schedule.history_months(ratings, now)
    return monthly.report_month_calendar(ratings, i.movies(checked=False), first, last)


def late_rating_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Clean ratings of clean movies in months the saved cursor has already covered."""
    i = Inputs(spark, root)
    cursor = schedule.read_cursor(tables.report_cursor(spark, root))
    if cursor is None:
        return spark.createDataFrame([], "month date, rating_count bigint, rated_movies bigint")
    return monthly.backlog_months(i.ratings(), i.movies(checked=False), cursor)


# ------------------------------------------------------------------ profiles

def user_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per user: ratings, distinct movies, first and last time, rounded mean."""
    return profiles.user_activity_summary(Inputs(spark, root).ratings())


def weekday_rating_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rating volume and mean per UTC weekday."""
    return profiles.weekday_rating_profile(Inputs(spark, root).ratings())


def title_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Clean titles shared by several movie ids."""
    return profiles.title_collisions(Inputs(spark, root).movies(checked=False))


def latest_rating_per_user_movie(spark: SparkSession, root: str) -> DataFrame:
    """Each user's latest rating of each movie, with how often the pair was rated."""
    return profiles.latest_rating_per_user_movie(Inputs(spark, root).ratings())


def release_year_rating_summary(spark: SparkSession, root: str) -> DataFrame:
    """Ratings per release year, read off the flat reporting table."""
    i = Inputs(spark, root)
    fact = i.ratings()
    master = model.reporting_master(fact.withColumn("rating_id", F.lit(None).cast("long")), i.movies())
    return profiles.release_year_rating_summary(master)


def unrated_movies(spark: SparkSession, root: str) -> DataFrame:
    """Clean movies that never received a clean rating."""
    i = Inputs(spark, root)
    return profiles.unrated_movies(i.movies(checked=False), i.ratings())


def orphan_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Clean ratings of NULL or unknown movie ids, per movie id."""
    i = Inputs(spark, root)
    return profiles.orphan_ratings(i.ratings(), i.movies(checked=False))


def duplicate_rating_rows(spark: SparkSession, root: str) -> DataFrame:
    """Staged rating rows delivered more than once."""
    return profiles.duplicate_rating_rows(Inputs(spark, root).staged_ratings())


def genre_catalog_profile(spark: SparkSession, root: str) -> DataFrame:
    """How many clean movies carry each exact genre token, and how often it occurs."""
    return profiles.genre_catalog_profile(Inputs(spark, root).movies(checked=False))


def rejected_ratings_audit(spark: SparkSession, root: str) -> DataFrame:
    """Staged ratings that cleaning drops, with the first rule each breaks; stored beside the clean table."""
    rejected = clean.rejected_ratings(Inputs(spark, root).staged_ratings())
    return replace_table(spark, session.home_dir(spark, root, "clean") + "/rejected_ratings", lambda path: write_table(rejected, path))


def rejected_movies_audit(spark: SparkSession, root: str) -> DataFrame:
    """Staged movie rows that cleaning drops or whose id would break the movie key."""
    return clean.rejected_movies(Inputs(spark, root).staged_movies())


# ----------------------------------------------------------------- warehouse

def warehouse_refresh(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rebuild and publish the whole warehouse from the movie and rating tables; row count per table."""
    i = Inputs(spark, root)
    source = warehouse.input_fingerprint(*[spark.read.parquet(tables.table_path(root, t)) for t in ("movies", "ratings")])
    return warehouse.refresh_warehouse(spark, i.staged_movies(), i.staged_ratings(), _out(spark, root, "warehouse", out), source)


def movie_rating_history(spark: SparkSession, root: str, movie_id: int = 40) -> DataFrame:
    """Every rating that one movie received, from the published reporting table.

    Its files are sorted by movie within each month and carry Bloom filters on the id, so a lookup skips
    nearly all data of other movies.
    """
    master = published_warehouse(spark, root).table("reporting_master")
    return master.where(F.col("movie_id") == movie_id).select("movie_id", "title", "user_id", "rating", "rating_time")


# ------------------------------------------------------------- report runs

def _store(spark: SparkSession, root: str, out_dir: str) -> schedule.CursorStore:
    """Cursor state of a run folder, seeded from the root's ``report_cursor`` table on first use."""
    store = schedule.CursorStore(f"{out_dir}/state/report_cursor.json")
    store.seed(tables.report_cursor(spark, root))
    return store


def monthly_report_run(
    spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END, out: str | None = None, added=()
) -> DataFrame:
    """The four reports on ``[start, end)`` as rows, written as CSV files together with ``added`` ones."""
    i = Inputs(spark, root)
    start, end = to_date(start), to_date(end)
    rows, _ = report_runs.run_window(spark, i.ratings(start, end), i.movies(), start, end, _out(spark, root, "reports", out), added)
    return rows


def report_csv_export(
    spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END, out: str | None = None
) -> DataFrame:
    """The four report files of ``[start, end)``: name, row count and exact text."""
    i = Inputs(spark, root)
    start, end = to_date(start), to_date(end)
    return report_runs.export_window(i.ratings(start, end), i.movies(), start, end, _out(spark, root, "reports", out))


def manual_report_range(
    spark: SparkSession, root: str, start_text: str = "2015-01", end_text: str | None = None, out: str | None = None, added=()
) -> DataFrame:
    """Manual trigger: reports for a start text and optional end text; the cursor is untouched."""
    i = Inputs(spark, root)
    start, end = report_runs.resolve_period(start_text, end_text)
    return report_runs.manual_range(
        spark, i.ratings(start, end), i.movies(), start_text, end_text, _out(spark, root, "manual", out), added
    )


def request_window_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Every stored report request resolved to its window, or the reason it cannot run."""
    session.configure(spark)
    return report_runs.resolve_requests(tables.report_requests(spark, root))


def report_request_batch(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Serve every stored manual request: its window's four reports, files and rejected ids."""
    i = Inputs(spark, root)
    requests = tables.report_requests(spark, root)
    # The scan skips what lies before or after all requested windows.
    start, end = report_runs.resolve_requests(requests).agg(F.min("window_start"), F.max("window_end")).first()
    return report_runs.request_batch(spark, i.ratings(start, end), i.movies(), requests, _out(spark, root, "requests", out))


def next_report_window(spark: SparkSession, root: str, now=DEFAULT_NOW) -> DataFrame:
    """The month the next scheduled run covers, from the saved cursor, the data and the clock."""
    i = Inputs(spark, root)
    cursor = schedule.read_cursor(tables.report_cursor(spark, root))
    w = schedule.next_window(cursor, now, lambda: schedule.first_month(i.ratings()))
    return spark.createDataFrame(
        [(w["window_start"], w["window_end"], w["label"], w["cursor_after"])],
        "window_start date, window_end date, label string, cursor_after string",
    )


def _due_ratings(i: Inputs, store: schedule.CursorStore, now, one_month: bool) -> DataFrame:
    """Ratings of the next month to report, or of all months due, so that the scan skips earlier history.

    Without a saved cursor the run looks for its first month in all ratings.
    """
    cursor = store.get()
    if cursor is None:
        return i.ratings()
    first = schedule.next_month(cursor, now, None)
    return i.ratings(first, plus_one_month(first) if one_month else schedule.now_month(now))


def next_month_report(spark: SparkSession, root: str, now=DEFAULT_NOW, out: str | None = None, added=()) -> DataFrame:
    """Scheduled run: next unreported month's four reports, then the cursor moves to it."""
    i = Inputs(spark, root)
    out = _out(spark, root, "scheduled", out)
    store = _store(spark, root, out)
    return report_runs.next_month_report(spark, _due_ratings(i, store, now, True), i.movies(), store, now, out, added)


def cursor_catch_up(spark: SparkSession, root: str, now=DEFAULT_NOW, out: str | None = None, added=()) -> DataFrame:
    """Scheduled runs repeated until the cursor reaches the last completed month."""
    i = Inputs(spark, root)
    out = _out(spark, root, "catch_up", out)
    store = _store(spark, root, out)
    return report_runs.catch_up(spark, _due_ratings(i, store, now, False), i.movies(), store, now, out, added)


def report_backfill(spark: SparkSession, root: str, now=DEFAULT_NOW, out: str | None = None) -> DataFrame:
    """All four reports for every completed month of history, in one pass; cursor left at the last month."""
    i = Inputs(spark, root)
    out = _out(spark, root, "backfill", out)
    return report_runs.backfill(spark, i.ratings(), i.movies(), now, out, _store(spark, root, out))[0]


def monthly_report_files(spark: SparkSession, root: str, now=DEFAULT_NOW, out: str | None = None) -> DataFrame:
    """Every file that a backfill of the monthly reports has written, with its size and rows."""
    i = Inputs(spark, root)
    _, _, written = report_runs.backfill(spark, i.ratings(), i.movies(), now, _out(spark, root, "report_files", out))
    return written.withColumnRenamed("window_start", "report_month")


def report_set_backfill(
    spark: SparkSession, root: str, now=DEFAULT_NOW, added=(named_reports.RATINGS_BY_STAR,), out: str | None = None
) -> DataFrame:
    """The lines of all reports, those that users added included, for every completed month."""
    i = Inputs(spark, root)
    wh = published_warehouse(spark, root)
    _, lines, _ = report_runs.backfill(spark, wh.fact(), wh.movies(), now, _out(spark, i.root, "report_set", out), added=added)
    return lines.withColumnRenamed("window_start", "report_month")


def stale_report_refresh(spark: SparkSession, root: str, now=DEFAULT_NOW, out: str | None = None) -> DataFrame:
    """Completed months whose ratings changed since their reports were written; their files are written again."""
    from cinestar.plans.stale_reports import refresh_stale_reports

    i = Inputs(spark, root)
    return refresh_stale_reports(i.ratings(), i.movies(), schedule.now_month(now), _out(spark, root, "stale_reports", out))


def backfill_movie_reports(spark: SparkSession, root: str, now=DEFAULT_NOW) -> DataFrame:
    """Best and worst ten movies of every completed month, in one pass."""
    i = Inputs(spark, root)
    ratings = i.ratings()
    first, last = schedule.history_months(ratings, now)
    in_range = monthly.with_month(ratings).where((F.col("month") >= F.lit(first)) & (F.col("month") <= F.lit(last)))
    stats = reports.movie_rating_stats(in_range, i.movies(), 1, ["month"])
    return monthly.backfill_movie_reports(stats)


def backfill_genre_reports(spark: SparkSession, root: str, now=DEFAULT_NOW) -> DataFrame:
    """Most and least rated five genres of every completed month, in one pass."""
    i = Inputs(spark, root)
    ratings = i.ratings()
    first, last = schedule.history_months(ratings, now)
    in_range = monthly.with_month(ratings).where((F.col("month") >= F.lit(first)) & (F.col("month") <= F.lit(last)))
    return monthly.backfill_genre_reports(monthly.monthly_genre_trend(in_range, i.movies()))


# -------------------------------------------------------------- deliveries

def archive_member_scan(spark: SparkSession, root: str) -> DataFrame:
    """Movie and rating files inside each zipped delivery, marking the ones a load takes."""
    from cinestar.sources import archives as arch

    session.configure(spark)
    return arch.member_listing(tables.source_archives(spark, root))


def movies_csv_scan(spark: SparkSession, root: str) -> DataFrame:
    """Staging movie rows parsed from the selected movies.csv of every archive."""
    from cinestar.sources import archives as arch
    from cinestar.sources import csv_fields

    session.configure(spark)
    return csv_fields.movie_rows(arch.movie_records(tables.source_archives(spark, root)))


def ratings_csv_scan(spark: SparkSession, root: str) -> DataFrame:
    """Staging rating rows parsed by position from the selected ratings.csv of every archive.

    A malformed line anywhere fails the job. The parsed lines are stored once
    and both the check and the result read the stored copy.
    """
    from cinestar.plans.deliveries import staged_archives

    session.configure(spark)
    _, ratings = staged_archives(tables.source_archives(spark, root))
    return ratings.select(F.col("delivery").alias("path"), "user_id", "movie_id", "rating", "rating_timestamp")


def archive_warehouse_refresh(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rebuild the warehouse from zipped deliveries: select, parse with fixed schemas, then refresh."""
    from cinestar.plans.deliveries import staged_archives

    session.configure(spark)
    movies, ratings = staged_archives(tables.source_archives(spark, root))
    return warehouse.refresh_warehouse(spark, movies, ratings, _out(spark, root, "archive_warehouse", out))


def delivery_report_refresh(spark: SparkSession, root: str, now=DEFAULT_NOW, out: str | None = None) -> DataFrame:
    """Add new archives to a warehouse of its own and report again on every completed month that archives changed."""
    from cinestar.plans import deliveries

    wh = published_warehouse(spark, root, _out(spark, root, "delivered_warehouse", out))
    deliveries.add_deliveries(wh, tables.source_archives(spark, root))
    months = session.stored(deliveries.changed_months(wh, schedule.now_month(now)), "changed-months")
    ratings = wh.fact().join(F.broadcast(months.select(F.col("window_start").alias("rating_month"))), "rating_month", "left_semi")
    rows, _, _ = report_runs.monthly_runs(ratings, wh.movies(), months, f"{wh.root}/reports")
    return rows


def csv_warehouse_refresh(spark: SparkSession, movies_path: str, ratings_path: str, out: str) -> DataFrame:
    """Rebuild the warehouse in ``out`` from plain CSV files of any size; return the flat reporting table."""
    from cinestar.sources import plain_csv

    session.configure(spark)
    warehouse.refresh_warehouse(spark, plain_csv.movies(spark, movies_path), plain_csv.ratings(spark, ratings_path), out)
    return warehouse.Warehouse(spark, out).table("reporting_master").drop("rating_id", "rating_month")


# ---------------------------------------------------------------- streams

def stream_ratings_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stream rating files landing in ``root``: kept rows to the fact, the rest to quarantine; returns the fact."""
    from cinestar import schemas
    from cinestar.streaming import jobs as streams

    session.configure(spark)
    out = _out(spark, root, "stream_ratings", out)
    stream = streams.file_stream(spark, f"{root}/ratings[.]parquet", schemas.STAGING_RATINGS)
    return streams.ingest_ratings(stream, out)[0]


def stream_monthly_movie_stats(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per-month, per-movie counts and means kept current as rating files land in ``root``."""
    from cinestar import schemas
    from cinestar.streaming import jobs as streams

    i = Inputs(spark, root)
    out = _out(spark, root, "stream_movie_stats", out)
    stream = streams.file_stream(spark, f"{root}/ratings[.]parquet", schemas.STAGING_RATINGS)
    return streams.monthly_movie_stats(stream, i.movies(checked=False), out)


def stream_monthly_genre_counts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per-month genre counts kept current as rating files land in ``root``."""
    from cinestar import schemas
    from cinestar.streaming import jobs as streams

    i = Inputs(spark, root)
    out = _out(spark, root, "stream_genre_counts", out)
    stream = streams.file_stream(spark, f"{root}/ratings[.]parquet", schemas.STAGING_RATINGS)
    return streams.monthly_genre_counts(stream, i.movies(), out)


def stream_late_rating_alerts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Arriving ratings dated in months the saved cursor has already reported."""
    from cinestar import schemas
    from cinestar.streaming import jobs as streams

    session.configure(spark)
    cursor = schedule.read_cursor(tables.report_cursor(spark, root))
    out = _out(spark, root, "stream_late_alerts", out)
    stream = streams.file_stream(spark, f"{root}/ratings[.]parquet", schemas.STAGING_RATINGS)
    return streams.late_rating_alerts(stream, cursor, out)


def stream_archive_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each newly landed delivery parsed once and appended to staging; returns the staged rating rows."""
    from cinestar.streaming import jobs as streams

    session.configure(spark)
    out = _out(spark, root, "stream_archives", out)
    stream = streams.file_stream(spark, f"{root}/source_archives[.]parquet", streams.ARCHIVE_SCHEMA)
    return streams.ingest_archives(stream, out)[0]


# --------------------------------------------------- estimates and models

def _known_ratings(i: Inputs) -> DataFrame:
    """Clean ratings whose movie is in the clean catalog (semi-join on the movie id)."""
    known = i.movies(checked=False).select(F.col("movie_id").alias("_known"))
    ratings = i.ratings()
    return ratings.join(known, ratings["movie_id"].cast("long") == F.col("_known"), "left_semi")


def approx_monthly_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct users per month (HyperLogLog++, within a few percent)."""
    from cinestar.operators import approx

    return approx.approx_monthly_active_users(Inputs(spark, root).ratings())


def approx_most_rated_movies(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Movies holding at least ``share`` of all ratings of known movies, with their counts."""
    from cinestar.operators import approx

    i = Inputs(spark, root)
    return approx.approx_most_rated_movies(i.ratings(), i.movies(checked=False), share)


def approx_movie_rating_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate lower quartile, median and upper quartile rating of each known movie."""
    from cinestar.operators import approx

    i = Inputs(spark, root)
    return approx.approx_movie_rating_quantiles(i.ratings(), i.movies(checked=False))


DEFAULT_SPLIT = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)


def rating_prediction_model(spark: SparkSession, root: str, split_time=DEFAULT_SPLIT, out: str | None = None) -> DataFrame:
    """Fit user and movie rating tendencies on ratings before ``split_time``; predict the later ones.

    The model and a metrics file (its error and the per-movie-mean baseline
    error on the held-out rows) are saved in the run folder.
    """
    import json

    from cinestar.functions.ratings import to_utc_datetime
    from cinestar.operators import predict
    from cinestar.sinks import files

    i = Inputs(spark, root)
    split = to_utc_datetime(split_time)
    data = _known_ratings(i).where(F.col("user_id").isNotNull())
    train = data.where(F.col("rating_time") < F.lit(split))
    later = data.where(F.col("rating_time") >= F.lit(split))
    model = predict.fit(train)
    out = _out(spark, root, "rating_model", out)
    model.save(f"{out}/model")
    model = predict.BiasModel.load(spark, f"{out}/model")
    scored = predict.predict(model, later)
    metrics = predict.rmse(scored).first().asDict()
    files.write_text(f"{out}/metrics.json", json.dumps(metrics))
    return scored.select("user_id", "movie_id", "rating_time", "rating", "prediction")


def user_engagement_report(spark: SparkSession, root: str) -> DataFrame:
    """Monthly active, new and returning users and ratings per user, beside the month's top genre."""
    from cinestar.operators import engagement

    i = Inputs(spark, root)
    return engagement.user_engagement(i.ratings(), i.movies())


def user_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many of the users who began rating in a month still rate in each later month."""
    from cinestar.operators import engagement

    return engagement.cohort_retention(Inputs(spark, root).ratings())


def custom_named_report(
    spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END, report=named_reports.MOST_ACTIVE_USERS, out: str | None = None
) -> DataFrame:
    """A report that users added (the most active users) on one window, written beside the standard four."""
    i = Inputs(spark, root)
    ratings, movies = i.ratings(start, end), i.movies()
    report_runs.run_window(spark, ratings, movies, to_date(start), to_date(end), _out(spark, root, "reports", out), [report])
    rows = named_reports.report_rows(report, named_reports.in_one_window(ratings, start, end), movies)
    return rows.drop("window_start")
