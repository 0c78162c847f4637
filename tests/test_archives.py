"""Zip delivery scans against a brute-force reading of the same archives with zipfile and csv."""

import csv
import datetime as dt
import io
import zipfile
from decimal import ROUND_HALF_UP, Decimal

import pytest

from cinestar.sources import archives


def _zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, text in members:
            z.writestr(name, text)
    return buf.getvalue()


# Deliveries made up for the test, with the odd lines the loader must handle.
MOVIES_CSV = (
    'movieId,title,genres\r\n1,"Heat, The (1995)",Action|Crime\r\n2,NA,Drama\r\n3,"Say ""Hi""\nagain",\r\n'
    "4,  padded  ,(none)\r\n,No Id,Comedy\r\n5,null,N/A\r\n"
)
RATINGS_CSV = 'uid,mid,stars,when\n1,1,4.0,100\n2,1," 3.50 ",200\n3,2,0.45,\n,3,5.04,300\n4,3,5.05,400\n4,3,5.05,400\n5,4,,500\n'
ARCHIVES = [
    (
        "file:///landing/a.zip",
        [
            ("top/README.txt", "hello"),
            ("top/sub/ratings.csv", RATINGS_CSV),
            ("top/movies.csv", MOVIES_CSV),
            ("top/ratings.csv", "x,y,z,w\n9,9,1.0,1\n"),
            ("top/extras/user_ratings.csv", "a,b\n"),
            ("top/ratings.csv.bak", "junk"),
        ],
    ),
    ("file:///landing/b.zip", [("b/ratings.csv", "h\n7,7,2.0,7\r\n")]),
]


@pytest.fixture(scope="module")
def archive_df(spark):
    rows = [(p, dt.datetime(2024, 1, 1), len(_zip(m)), _zip(m)) for p, m in ARCHIVES]
    return spark.createDataFrame(rows, "path string, modification_time timestamp, length bigint, content binary")


def _brute_listing():
    out = set()
    for path, members in ARCHIVES:
        seen = set()
        for name, text in members:
            if not (name.endswith("movies.csv") or name.endswith("ratings.csv")):
                continue
            base = name.rsplit("/", 1)[-1]
            chosen = base in ("movies.csv", "ratings.csv") and base not in seen
            seen.add(base)
            out.add((path, name, base, len(text.encode()), chosen))
    return out


def test_member_listing(archive_df):
    got = {tuple(r) for r in archives.member_listing(archive_df).collect()}
    assert got == _brute_listing()


def _brute_ratings():
    rows = []
    for path, members in ARCHIVES:
        name = None
        for (p, member, base, _, chosen) in _brute_listing():
            if p == path and chosen and base == "ratings.csv":
                name = member
        text = dict(members)[name]
        for line in text.replace("\r\n", "\n").split("\n")[1:]:
            if not line:
                continue
            f = [x.strip().strip('"').strip() for x in line.split(",")]

            def num(x, kind):
                if x == "":
                    return None
                if kind == "rating":
                    return Decimal(x).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP)
                return int(x)

            rows.append((path, num(f[0], "int"), num(f[1], "int"), num(f[2], "rating"), num(f[3], "int")))
    return sorted(rows, key=str)


def test_long_titles_are_kept(spark):
    title = "x" * 200_000
    content = _zip([("drop/movies.csv", f"movieId,title,genres\n1,{title},Drama\n")])
    drop = spark.createDataFrame([("p", bytearray(content))], "path string, content binary")
    assert archives.movie_records(drop).first()["title"] == title
