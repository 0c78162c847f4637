"""Zipped CSV deliveries: list members, pick the movie and rating files, cut them into records.

Input rows are ``path, content`` per archive (a ``binaryFile`` read of a landing
folder, or a table of archives). Zip is not splittable, so each archive is
opened by one task; Python there only reads the zip directory and decompresses
members as a stream, so its memory doesn't grow with them. Rating files are handed
to Spark as line-aligned text chunks and split and parsed by Spark expressions.
Movie files can hold quoted line breaks, so their records are cut by the standard
CSV reader in the same task; field rules are applied afterwards in Spark (both in
``sources.csv_fields``).
"""

from __future__ import annotations

import csv
import io
import sys
import zipfile
from collections.abc import Iterable, Iterator
from typing import IO

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# The functions below run in executor Python workers; ship them by value so
# executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# File names a load takes from an archive; matched on the part after the last '/'.
MOVIES_FILE = "movies.csv"
RATINGS_FILE = "ratings.csv"
LOAD_FILES = (MOVIES_FILE, RATINGS_FILE)

CHUNK_BYTES = 8 << 20

MEMBER_SCHEMA = "path string, member string, base_name string, uncompressed_bytes bigint, selected boolean"
CHUNK_SCHEMA = "path string, member string, chunk_no int, first_line bigint, text string"
MOVIE_RECORD_SCHEMA = "path string, record_no bigint, movie_id_text string, title string, genres string"


def base_name(member: str) -> str:
    return member.rsplit("/", 1)[-1]


def listed_members(names: Iterable[str]) -> list[tuple[str, bool]]:
    """Members whose full name ends in a load file name, in listing order, with their selection flag.

    A member is selected when its base name is exactly a load file name and no
    earlier member of the same archive has that base name.
    """
    seen: set[str] = set()
    out = []
    for name in names:
        if not name.endswith(LOAD_FILES):
            continue
        base = base_name(name)
        chosen = base in LOAD_FILES and base not in seen
        if base in LOAD_FILES:
            seen.add(base)
        out.append((name, chosen))
    return out


def _archives(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, zipfile.ZipFile]]:
    for batch in batches:
        paths = batch.column("path").to_pylist()
        contents = batch.column("content")
        for i, path in enumerate(paths):
            yield path, zipfile.ZipFile(io.BytesIO(contents[i].as_py()))


def _list(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path, zf in _archives(batches):
        infos = {i.filename: i for i in zf.infolist() if not i.is_dir()}
        rows = listed_members(infos)
        if rows:
            yield pa.RecordBatch.from_pydict(
                {
                    "path": [path] * len(rows),
                    "member": [m for m, _ in rows],
                    "base_name": [base_name(m) for m, _ in rows],
                    "uncompressed_bytes": [infos[m].file_size for m, _ in rows],
                    "selected": [s for _, s in rows],
                }
            )


def member_listing(archives: DataFrame) -> DataFrame:
    """One row per movie or rating file found in each archive: ``path, member, base_name, uncompressed_bytes, selected``."""
    return archives.select("path", "content").mapInArrow(_list, MEMBER_SCHEMA)


def _selected(zf: zipfile.ZipFile, wanted: str) -> str | None:
    for name, chosen in listed_members(i.filename for i in zf.infolist() if not i.is_dir()):
        if chosen and base_name(name) == wanted:
            return name
    return None


def _chunks(source: IO[bytes], chunk_bytes: int) -> Iterator[tuple[int, int, bytes]]:
    """``(chunk_no, first_line, bytes)`` slices of a stream, each ending at a line break.

    One block is held at a time, with the unfinished line before it.
    """
    no, line, rest = 0, 0, []
    while block := source.read(chunk_bytes):
        cut = block.rfind(b"\n") + 1
        if cut:
            piece = b"".join([*rest, block[:cut]])
            yield no, line, piece
            no, line, rest = no + 1, line + piece.count(b"\n"), []
        rest.append(block[cut:])
    if any(rest):
        yield no, line, b"".join(rest)


def _rating_chunks(chunk_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, zf in _archives(batches):
            member = _selected(zf, RATINGS_FILE)
            if member is None:
                continue
            with zf.open(member) as source:
                for no, first, piece in _chunks(source, chunk_bytes):
                    yield pa.RecordBatch.from_pydict(
                        {
                            "path": [path],
                            "member": [member],
                            "chunk_no": pa.array([no], pa.int32()),
                            "first_line": pa.array([first], pa.int64()),
                            "text": [piece.decode("utf-8")],
                        }
                    )

    return run


def rating_chunks(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The selected ratings.csv of each archive as line-aligned text chunks: ``path, member, chunk_no, first_line, text``."""
    return archives.select("path", "content").mapInArrow(_rating_chunks(chunk_bytes), CHUNK_SCHEMA)


def _movie_records(batch_rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(2**31 - 1)
        for path, zf in _archives(batches):
            member = _selected(zf, MOVIES_FILE)
            if member is None:
                continue
            reader = csv.reader(io.TextIOWrapper(zf.open(member), "utf-8-sig", newline=""), strict=False)
            header = next(reader, None)
            if header is None:
                continue
            pos = {name: header.index(name) if name in header else None for name in ("movieId", "title", "genres")}
            cols: dict[str, list] = {"record_no": [], "movie_id_text": [], "title": [], "genres": []}
            for no, rec in enumerate(reader, start=1):
                cols["record_no"].append(no)
                for key, name in (("movie_id_text", "movieId"), ("title", "title"), ("genres", "genres")):
                    i = pos[name]
                    cols[key].append(rec[i] if i is not None and i < len(rec) else None)
                if len(cols["record_no"]) >= batch_rows:
                    yield pa.RecordBatch.from_pydict({"path": [path] * len(cols["record_no"]), **cols})
                    cols = {k: [] for k in cols}
            if cols["record_no"]:
                yield pa.RecordBatch.from_pydict({"path": [path] * len(cols["record_no"]), **cols})

    return run


def movie_records(archives: DataFrame, batch_rows: int = 65536) -> DataFrame:
    """Records of the selected movies.csv of each archive, fields as raw text, located by header name."""
    return archives.select("path", "content").mapInArrow(_movie_records(batch_rows), MOVIE_RECORD_SCHEMA)
