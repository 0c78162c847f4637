"""Small whole files (report CSVs, pointers, state) on any filesystem PyArrow can open.

Paths may be plain local paths or URIs (``file:``, ``hdfs://``, ``s3://`` ...),
the same strings Spark's readers and writers take. A file is written to a
temporary sibling first and then moved into place, so readers never see half a
file.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs as pafs


def resolve(path: str) -> tuple[pafs.FileSystem, str]:
    """The filesystem that holds ``path``, and the path within it."""
    if path.startswith("file:"):
        rest = path[len("file:"):]
        return pafs.LocalFileSystem(), "/" + rest.lstrip("/")
    if "://" in path:
        return pafs.FileSystem.from_uri(path)
    return pafs.LocalFileSystem(), path


def _parent(p: str) -> str:
    return p.rsplit("/", 1)[0] if "/" in p else ""


@contextmanager
def replacing(path: str) -> Iterator[pa.NativeFile]:
    """A stream whose content becomes the file ``path`` at the end, in place of one of that name."""
    filesystem, p = resolve(path)
    parent = _parent(p)
    if parent:
        filesystem.create_dir(parent, recursive=True)
    tmp = f"{parent}/.{p.rsplit('/', 1)[-1]}.{uuid.uuid4().hex}.tmp" if parent else f".{p}.{uuid.uuid4().hex}.tmp"
    with filesystem.open_output_stream(tmp) as out:
        yield out
    filesystem.move(tmp, p)


def write_bytes(path: str, data: bytes) -> None:
    """Write ``data`` to ``path`` (replacing a file of that name), creating folders as needed."""
    with replacing(path) as out:
        out.write(data)


def write_text(path: str, text: str) -> None:
    write_bytes(path, text.encode("utf-8"))


def read_text(path: str) -> str | None:
    """Contents of ``path`` as UTF-8 text, or None when there is no such file."""
    filesystem, p = resolve(path)
    if filesystem.get_file_info(p).type != pafs.FileType.File:
        return None
    with filesystem.open_input_stream(p) as src:
        return src.read().decode("utf-8")


def exists(path: str) -> bool:
    filesystem, p = resolve(path)
    return filesystem.get_file_info(p).type != pafs.FileType.NotFound


def list_files(path: str) -> list[str]:
    """Base names of the files directly inside folder ``path`` (empty when it does not exist)."""
    filesystem, p = resolve(path)
    if filesystem.get_file_info(p).type != pafs.FileType.Directory:
        return []
    infos = filesystem.get_file_info(pafs.FileSelector(p, recursive=False))
    return sorted(i.base_name for i in infos if i.type == pafs.FileType.File)


def join(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/")] + [x.strip("/") for x in parts])
