"""DuckDB statements that state what the jobs return, used to test them.

Each constant is one standalone statement over the raw tables registered as
views under their own names (``movies``, ``ratings``, ``report_cursor``,
``report_requests``). Parameters match the defaults in ``cinestar.jobs``.
Exact rounded means use integer arithmetic: ``floor((200 * sum + n) / (2 * n))``
hundredths is the mean rounded half away from zero for positive ratings.
"""

from __future__ import annotations

WINDOW_START = "2015-01-01"
WINDOW_END = "2016-01-01"
NOW = "2024-01-15 00:00:00"

CLEAN_MOVIES = """
select movie_id, trim(title, ' ') as title, genres
from movies where movie_id is not null and title is not null
"""

CLEAN_RATINGS = """
select user_id, movie_id, rating, make_timestamp(rating_timestamp * 1000000) as rating_time
from ratings
where rating is not null and rating between 0.5 and 5.0 and rating_timestamp is not null
"""


def _mean(total: str, n: str) -> str:
    return f"cast(((cast({total} * 200 as bigint) + {n}) // (2 * {n})) / 100.0 as decimal(3,2))"


def _with(*ctes: tuple[str, str]) -> str:
    return "with " + ",\n".join(f"{name} as ({body})" for name, body in ctes)


_BASE = (("cm", CLEAN_MOVIES), ("cr", CLEAN_RATINGS))

WINDOW_RATINGS = f"""
select * from cr where rating_time >= timestamp '{WINDOW_START}' and rating_time < timestamp '{WINDOW_END}'
"""

MOVIE_STATS = f"""
select cast(w.movie_id as bigint) as movie_id, cm.title, count(*) as num_ratings,
       cast(sum(w.rating) as decimal(12,1)) as rating_sum, {_mean("sum(w.rating)", "count(*)")} as avg_rating
from wr w join cm on cm.movie_id = w.movie_id
group by w.movie_id, cm.title
"""

GENRE_TOKENS = """
select movie_id, unnest(string_split(genres, '|')) as genre
from cm where genres is not null and genres <> ''
"""

GENRE_COUNTS = """
select t.genre, cast(count(*) as bigint) as total_ratings
from wr w join tok t on t.movie_id = w.movie_id
group by t.genre
"""

_WINDOWED = _BASE + (("wr", WINDOW_RATINGS),)

CLEAN_MOVIES_SQL = CLEAN_MOVIES
CLEAN_RATINGS_SQL = CLEAN_RATINGS

MOVIE_RATING_STATS_SQL = _with(*_WINDOWED, ("ms", MOVIE_STATS)) + "\nselect * from ms where num_ratings >= 5"

GENRE_RATING_COUNTS_SQL = _with(*_WINDOWED, ("tok", GENRE_TOKENS), ("gc", GENRE_COUNTS)) + "\nselect * from gc"


def _movie_rank(desc: bool) -> str:
    order = "avg_rating desc" if desc else "avg_rating asc"
    return (
        _with(*_WINDOWED, ("ms", MOVIE_STATS))
        + f"""
select cast(rank as integer) as rank, title, num_ratings, avg_rating from (
  select row_number() over (order by {order}, movie_id) as rank, * from ms where num_ratings >= 5
) where rank <= 10"""
    )


def _genre_rank(desc: bool) -> str:
    order = "total_ratings desc" if desc else "total_ratings asc"
    return (
        _with(*_WINDOWED, ("tok", GENRE_TOKENS), ("gc", GENRE_COUNTS))
        + f"""
select cast(rank as integer) as rank, genre, total_ratings from (
  select row_number() over (order by {order}, genre) as rank, * from gc
) where rank <= 5"""
    )


TOP_10_MOVIES_BY_AVG_RATING_SQL = _movie_rank(True)
LEAST_10_MOVIES_BY_AVG_RATING_SQL = _movie_rank(False)
TOP_5_GENRES_BY_RATINGS_SQL = _genre_rank(True)
LEAST_5_GENRES_BY_RATINGS_SQL = _genre_rank(False)

TOP_MOVIES_PER_GENRE_SQL = (
    _with(*_WINDOWED, ("ms", MOVIE_STATS), ("tok", "select distinct movie_id, genre from (" + GENRE_TOKENS + ")"))
    + """
select genre, cast(rank as integer) as rank, movie_id, title, num_ratings, avg_rating from (
  select row_number() over (partition by t.genre order by ms.avg_rating desc, ms.movie_id) as rank,
         t.genre, ms.movie_id, ms.title, ms.num_ratings, ms.avg_rating
  from ms join tok t on t.movie_id = ms.movie_id where ms.num_ratings >= 5
) where rank <= 10"""
)


MONTH_OF = "cast(date_trunc('month', {}) as date)"
LAST_MONTH = "date '2023-12-01'"  # last completed month before NOW

DIM_MOVIE_SQL = CLEAN_MOVIES

DIM_USER_SQL = _with(*_BASE) + "\nselect distinct user_id from cr"

DIM_DATE_SQL = (
    _with(*_BASE, ("d", "select distinct cast(rating_time as date) as date from cr"))
    + """
select date, cast(strftime(date, '%Y%m%d') as integer) as date_id, cast(year(date) as integer) as year,
       cast(month(date) as integer) as month, rpad(monthname(date), 9, ' ') as month_name,
       'Q' || cast(quarter(date) as varchar) as quarter, rpad(dayname(date), 9, ' ') as day_of_week,
       dayofweek(date) in (0, 6) as is_weekend
from d"""
)

MOVIE_GENRE_TOKENS_SQL = (
    _with(*_BASE, ("a", "select movie_id, string_split(genres, '|') as arr from cm where genres <> ''"))
    + "\nselect movie_id, cast(generate_subscripts(arr, 1) as integer) as position, unnest(arr) as genre from a"
)

MOVIE_RELEASE_YEARS_SQL = (
    _with(*_BASE)
    + r"""
select movie_id, title, cast(nullif(regexp_extract(title, '\(([0-9]{4})\)\z', 1), '') as integer) as release_year
from cm"""
)

PRIMARY_KEY_VIOLATIONS_SQL = (
    _with(*_BASE)
    + """
select 'clean_movies' as table_name, cast(movie_id as varchar) as key_value, count(*) as occurrences
from cm group by movie_id having count(*) > 1 or movie_id is null
union all
select 'dim_user', cast(user_id as varchar), count(*) from (select distinct user_id from cr)
group by user_id having count(*) > 1 or user_id is null"""
)

UNIQUE_VIOLATIONS_SQL = (
    _with(*_BASE, ("d", "select distinct cast(rating_time as date) as date from cr"))
    + "\nselect date, count(*) as occurrences from d group by date having count(*) > 1"
)

DIMENSION_ROW_COUNTS_SQL = (
    _with(*_BASE)
    + """
select 'dim_movie' as table_name, count(*) as row_count from cm
union all select 'dim_user', count(*) from (select distinct user_id from cr)
union all select 'dim_date', count(*) from (select distinct cast(rating_time as date) from cr)"""
)

FACT_MONTH_LAYOUT_SQL = (
    _with(*_BASE) + f"\nselect {MONTH_OF.format('rating_time')} as rating_month, count(*) as row_count from cr group by 1"
)

EARLIEST_RATING_SQL = (
    _with(*_BASE, ("e", "select coalesce(min(rating_time), timestamp '1995-01-01') as earliest from cr"))
    + f"\nselect earliest, {MONTH_OF.format('earliest')} as first_month from e"
)

_MONTHLY = _BASE + (("mr", f"select *, {MONTH_OF.format('rating_time')} as month from cr"),)

MONTHLY_MOVIE_STATS_SQL = (
    _with(*_MONTHLY)
    + f"""
select r.month, cast(r.movie_id as bigint) as movie_id, count(*) as num_ratings,
       cast(sum(r.rating) as decimal(12,1)) as rating_sum, {_mean("sum(r.rating)", "count(*)")} as avg_rating
from mr r join cm on cm.movie_id = r.movie_id group by r.month, r.movie_id"""
)

MONTHLY_GENRE_TREND_SQL = (
    _with(*_MONTHLY, ("tok", GENRE_TOKENS))
    + """
select r.month, t.genre, cast(count(*) as bigint) as total_ratings
from mr r join tok t on t.movie_id = r.movie_id group by r.month, t.genre"""
)

MONTHLY_RATING_VOLUME_SQL = (
    _with(*_MONTHLY)
    + f"""
select month, count(*) as rating_count, count(distinct user_id) as distinct_users,
       count(distinct movie_id) as distinct_movies, {_mean("sum(rating)", "count(*)")} as avg_rating
from mr group by month"""
)

RATING_VALUE_DISTRIBUTION_SQL = _with(*_MONTHLY) + "\nselect month, rating, count(*) as rating_count from mr group by 1, 2"

_FIRST_MONTH = f"(select {MONTH_OF.format('coalesce(min(rating_time), timestamp ' + chr(39) + '1995-01-01' + chr(39) + ')')} from cr)"

REPORT_MONTH_CALENDAR_SQL = (
    _with(
        *_MONTHLY,
        ("months", f"select cast(unnest(generate_series({_FIRST_MONTH}, {LAST_MONTH}, interval 1 month)) as date) as month"),
        ("vol", "select month, count(*) as n from mr group by month"),
        ("pm", "select r.month, r.movie_id, count(*) as n from mr r where r.movie_id in (select movie_id from cm) group by 1, 2"),
        ("mv", "select month, count(*) as rated, count(*) filter (where n >= 5) as q from pm group by month"),
    )
    + """
select m.month, coalesce(vol.n, 0) as rating_count, coalesce(mv.rated, 0) as rated_movies,
       coalesce(mv.q, 0) as qualifying_movies
from months m left join vol on vol.month = m.month left join mv on mv.month = m.month"""
)

LATE_RATING_BACKLOG_SQL = (
    _with(
        *_MONTHLY,
        (
            "c",
            "select cast(strptime(cursor_month || '-01', '%Y-%m-%d') as date) as m from report_cursor "
            "where state_key = 'monthly_report_cursor' and cursor_month <> ''",
        ),
    )
    + """
select r.month, count(*) as rating_count, count(distinct r.movie_id) as rated_movies
from mr r
where r.movie_id in (select movie_id from cm) and r.month <= (select m from c)
group by r.month"""
)

USER_ACTIVITY_SUMMARY_SQL = (
    _with(*_BASE)
    + f"""
select user_id, count(*) as num_ratings, count(distinct movie_id) as distinct_movies,
       min(rating_time) as first_time, max(rating_time) as last_time, {_mean("sum(rating)", "count(*)")} as avg_rating
from cr where user_id is not null group by user_id"""
)

USER_COHORT_RETENTION_SQL = (
    _with(*_BASE)
    + """,
um as (select distinct user_id, cast(date_trunc('month', rating_time) as date) as month from cr where user_id is not null),
began as (select user_id, min(month) as cohort_month from um group by user_id),
sizes as (select cohort_month, count(*) as cohort_size from began group by cohort_month)
select cohort_month, cast(date_diff('month', cohort_month, month) as int) as months_since, count(*) as active_users, cohort_size
from um join began using (user_id) join sizes using (cohort_month) group by cohort_month, month, cohort_size"""
)

WEEKDAY_RATING_PROFILE_SQL = (
    _with(*_BASE)
    + f"""
select rpad(dayname(rating_time), 9, ' ') as day_of_week, dayofweek(rating_time) in (0, 6) as is_weekend,
       count(*) as num_ratings, {_mean("sum(rating)", "count(*)")} as avg_rating
from cr group by 1, 2"""
)

TITLE_COLLISIONS_SQL = (
    _with(*_BASE)
    + """
select title, count(distinct movie_id) as movie_count, list(distinct movie_id order by movie_id) as movie_ids
from cm group by title having count(distinct movie_id) >= 2"""
)

LATEST_RATING_PER_USER_MOVIE_SQL = (
    _with(
        *_BASE,
        (
            "g",
            "select user_id, movie_id, max(rating_time) as t, count(*) as n from cr "
            "where user_id is not null and movie_id is not null group by 1, 2",
        ),
    )
    + """
select g.user_id, g.movie_id, g.t as rating_time, max(c.rating) as rating, g.n as times_rated
from g join cr c on c.user_id = g.user_id and c.movie_id = g.movie_id and c.rating_time = g.t
group by g.user_id, g.movie_id, g.t, g.n"""
)

RELEASE_YEAR_RATING_SUMMARY_SQL = (
    _with(
        *_BASE,
        (
            "m",
            r"select r.movie_id, r.rating, cast(nullif(regexp_extract(cm.title, '\(([0-9]{4})\)\z', 1), '') as integer) as y "
            "from cr r join cm on cm.movie_id = r.movie_id",
        ),
    )
    + f"""
select y as release_year, count(*) as num_ratings, count(distinct movie_id) as num_movies,
       {_mean("sum(rating)", "count(*)")} as avg_rating
from m where y is not null group by y"""
)

UNRATED_MOVIES_SQL = (
    _with(*_BASE)
    + "\nselect movie_id, title, genres from cm where movie_id not in (select movie_id from cr where movie_id is not null)"
)

ORPHAN_RATINGS_SQL = (
    _with(*_BASE)
    + """
select movie_id, count(*) as rating_count, min(rating_time) as first_time, max(rating_time) as last_time
from cr where movie_id is null or movie_id not in (select movie_id from cm) group by movie_id"""
)

DUPLICATE_RATING_ROWS_SQL = """
select user_id, movie_id, rating, rating_timestamp, count(*) as copies
from ratings group by all having count(*) > 1
"""

GENRE_CATALOG_PROFILE_SQL = (
    _with(*_BASE, ("tok", GENRE_TOKENS))
    + "\nselect genre, count(distinct movie_id) as movie_count, count(*) as token_count from tok group by genre"
)

REJECTED_RATINGS_AUDIT_SQL = """
select user_id, movie_id, rating, rating_timestamp,
       case when rating is null then 'null_rating'
            when rating < 0.5 or rating > 5.0 then 'rating_out_of_range'
            else 'null_timestamp' end as reason
from ratings
where rating is null or rating < 0.5 or rating > 5.0 or rating_timestamp is null
"""

REJECTED_MOVIES_AUDIT_SQL = """
select movie_id, title, genres, case when movie_id is null then 'null_movie_id' else 'null_title' end as reason
from movies where movie_id is null or title is null
union all
select movie_id, title, genres, 'duplicate_movie_id' from movies
where movie_id is not null and title is not null and movie_id in (
  select movie_id from movies where movie_id is not null and title is not null group by movie_id having count(*) > 1)
"""

WAREHOUSE_REFRESH_SQL = (
    _with(*_BASE)
    + """
select 'staging_movies' as table_name, count(*) as row_count from movies
union all select 'staging_ratings', count(*) from ratings
union all select 'clean_movies', count(*) from cm
union all select 'clean_ratings', count(*) from cr
union all select 'dim_movie', count(*) from cm
union all select 'dim_user', count(*) from (select distinct user_id from cr)
union all select 'dim_date', count(*) from (select distinct cast(rating_time as date) from cr)
union all select 'fact_ratings', count(*) from cr
union all select 'reporting_master', count(*) from cr join cm on cm.movie_id = cr.movie_id"""
)


def _window_reports(windows_sql: str, keys: list[str]) -> str:
    """The four reports of every window of ``windows_sql`` (columns ``*keys, ws, we``) as report rows."""
    k = ", ".join(f"w.{c}" for c in keys)
    kk = ", ".join(keys)
    return _with(
        *_BASE,
        ("win", windows_sql),
        ("tok", GENRE_TOKENS),
        (
            "wr",
            f"select {k}, r.movie_id, r.rating from win w join cr r "
            "on r.rating_time >= cast(w.ws as timestamp) and r.rating_time < cast(w.we as timestamp)",
        ),
        (
            "ms",
            f"select {', '.join('r.' + c for c in keys)}, cast(r.movie_id as bigint) as movie_id, cm.title, "
            f"count(*) as n, {_mean('sum(r.rating)', 'count(*)')} as avg_rating "
            f"from wr r join cm on cm.movie_id = r.movie_id "
            f"group by {', '.join('r.' + c for c in keys)}, r.movie_id, cm.title having count(*) >= 5",
        ),
        (
            "gc",
            f"select {', '.join('r.' + c for c in keys)}, t.genre, cast(count(*) as bigint) as n "
            f"from wr r join tok t on t.movie_id = r.movie_id group by {', '.join('r.' + c for c in keys)}, t.genre",
        ),
    ) + f"""
select {kk}, report, cast(rank as integer) as rank, label, num_ratings, avg_rating from (
  select {kk}, 'top_10_movies_by_avg_rating' as report, title as label, n as num_ratings, avg_rating,
         row_number() over (partition by {kk} order by avg_rating desc, movie_id) as rank from ms
  union all
  select {kk}, 'least_10_movies_by_avg_rating', title, n, avg_rating,
         row_number() over (partition by {kk} order by avg_rating asc, movie_id) from ms
) where rank <= 10
union all
select {kk}, report, cast(rank as integer), label, num_ratings, avg_rating from (
  select {kk}, 'top_5_genres_by_ratings' as report, genre as label, n as num_ratings,
         cast(null as decimal(3,2)) as avg_rating,
         row_number() over (partition by {kk} order by n desc, genre) as rank from gc
  union all
  select {kk}, 'least_5_genres_by_ratings', genre, n, cast(null as decimal(3,2)),
         row_number() over (partition by {kk} order by n asc, genre) from gc
) where rank <= 5"""


def _single(ws: str, we: str) -> str:
    return f"select 1 as one, date '{ws}' as ws, date '{we}' as we"


MONTHLY_REPORT_RUN_SQL = (
    "select report, rank, label, num_ratings, avg_rating from ("
    + _window_reports(_single(WINDOW_START, WINDOW_END), ["one"])
    + ")"
)

MANUAL_REPORT_RANGE_SQL = (
    "select ws as window_start, we as window_end, report, rank, label, num_ratings, avg_rating from ("
    + _window_reports("select date '2015-01-01' as ws, date '2015-02-01' as we", ["ws", "we"])
    + ")"
)

_CURSOR_MONTH = (
    "(select cast(strptime(max(cursor_month) || '-01', '%Y-%m-%d') as date) from report_cursor "
    "where state_key = 'monthly_report_cursor' and cursor_month <> '')"
)
_NEXT_MONTH = (
    f"least(coalesce(cast({_CURSOR_MONTH} + interval 1 month as date), {_FIRST_MONTH}), {LAST_MONTH})"
)

NEXT_REPORT_WINDOW_SQL = (
    _with(*_BASE, ("n", f"select {_NEXT_MONTH} as m"))
    + """
select m as window_start, cast(m + interval 1 month as date) as window_end, strftime(m, '%Y-%m') as label,
       strftime(m, '%Y-%m') as cursor_after from n"""
)

NEXT_MONTH_REPORT_SQL = (
    "select report_month, report, rank, label, num_ratings, avg_rating from ("
    + _window_reports(
        f"select m as report_month, m as ws, cast(m + interval 1 month as date) as we from (select {_NEXT_MONTH} as m)",
        ["report_month"],
    )
    + ")"
)


def _month_range(first: str) -> str:
    return (
        f"select m as report_month, m as ws, cast(m + interval 1 month as date) as we from "
        f"(select cast(unnest(generate_series({first}, {LAST_MONTH}, interval 1 month)) as date) as m)"
    )


CURSOR_CATCH_UP_SQL = (
    "select report_month, report, rank, label, num_ratings, avg_rating from ("
    + _window_reports(_month_range(_NEXT_MONTH), ["report_month"])
    + ")"
)

REPORT_BACKFILL_SQL = (
    "select report_month, report, rank, label, num_ratings, avg_rating from ("
    + _window_reports(_month_range(_FIRST_MONTH), ["report_month"])
    + ")"
)

BACKFILL_MOVIE_REPORTS_SQL = (
    "select report_month, report, rank, label as title, num_ratings, avg_rating from ("
    + _window_reports(_month_range(_FIRST_MONTH), ["report_month"])
    + ") where report like '%movies%'"
)

BACKFILL_GENRE_REPORTS_SQL = (
    "select report_month, report, rank, label as genre, num_ratings as total_ratings from ("
    + _window_reports(_month_range(_FIRST_MONTH), ["report_month"])
    + ") where report like '%genres%'"
)


def _parse_period(col: str) -> str:
    y = f"cast(split_part({col}, '-', 1) as integer)"
    m = f"cast(split_part({col}, '-', 2) as integer)"
    d = f"cast(split_part({col}, '-', 3) as integer)"
    safe_m = f"least(greatest({m}, 1), 12)"
    month_days = f"day(last_day(make_date({y}, {safe_m}, 1)))"
    return (
        f"case when regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
        f"and {m} between 1 and 12 and {d} between 1 and {month_days} "
        f"then make_date({y}, {safe_m}, least(greatest({d}, 1), {month_days})) "
        f"when regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{1,2}}') and {m} between 1 and 12 "
        f"then make_date({y}, {safe_m}, 1) end"
    )


_RESOLVED = f"""
select request_id, start_date, end_date, {_parse_period("start_date")} as s, {_parse_period("end_date")} as e
from report_requests
"""

REQUEST_WINDOW_RESOLUTION_SQL = (
    _with(("p", _RESOLVED))
    + """
, q as (
  select request_id, case when start_date is null then 'automatic' else 'manual' end as mode,
         case when start_date is null then null when s is null then 'bad_start'
              when end_date is not null and e is null then 'bad_end' end as error,
         s, case when end_date is null then cast(s + interval 1 month as date) else e end as e2
  from p)
select request_id, mode, case when mode = 'manual' and error is null then s end as window_start,
       case when mode = 'manual' and error is null then e2 end as window_end, error
from q"""
)

REPORT_REQUEST_BATCH_SQL = (
    "select request_id, ws as window_start, we as window_end, report, rank, label, num_ratings, avg_rating from ("
    + _window_reports(
        "select request_id, ws, we from (" + REQUEST_WINDOW_RESOLUTION_SQL.replace("select request_id, mode,", "select request_id, mode,", 1)
        + ") x(request_id, mode, ws, we, error) where mode = 'manual' and error is null",
        ["request_id", "ws", "we"],
    )
    + ")"
)


STREAM_RATINGS_INGEST_SQL = CLEAN_RATINGS_SQL
STREAM_MONTHLY_MOVIE_STATS_SQL = MONTHLY_MOVIE_STATS_SQL
STREAM_MONTHLY_GENRE_COUNTS_SQL = MONTHLY_GENRE_TREND_SQL

STREAM_LATE_RATING_ALERTS_SQL = (
    _with(*_BASE, ("c", "select cast(strptime(cursor_month || '-01', '%Y-%m-%d') as date) as m from report_cursor "
                        "where state_key = 'monthly_report_cursor' and cursor_month <> ''"))
    + f"""
select user_id, movie_id, rating, rating_time, {MONTH_OF.format('rating_time')} as rating_month, (select m from c) as cursor_month
from cr where {MONTH_OF.format('rating_time')} <= (select m from c)"""
)


def statements() -> dict[str, str]:
    """Query name to DuckDB statement, for every query whose result SQL can state exactly."""
    return {
        name[: -len("_SQL")].lower(): value
        for name, value in globals().items()
        if name.endswith("_SQL") and isinstance(value, str)
    }
