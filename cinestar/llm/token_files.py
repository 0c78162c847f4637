"""Training token files: flat unsigned integers with 64-bit document offsets.

Every partition of the sorted corpus becomes three files that can be memory-mapped:

* ``*.ids``: all token ids, unsigned little-endian, 16 bits wide if the vocabulary fits, else 32
* ``*.offsets``: signed 64-bit positions of each document's first token in that file, and the end
* ``*.docs``: signed 64-bit document ids (a null id is stored as the smallest 64-bit number)

A prefix sum over the files' token counts gives each file its base in the whole corpus.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinestar.llm.texts import text_blocks
from cinestar.llm.token_ids import shared_encoder, vocabulary_size
from cinestar.session import stored
from cinestar.sinks import files

NO_ID = np.iinfo(np.int64).min
#: Tokens read at once from a memory-mapped file, in whole documents.
READ_TOKENS = 4_000_000


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Encode ``docs`` (doc_id, text) in ascending doc_id order into files in ``folder``.

    Null ids come first, repeated ids stay as repeated documents, null texts hold only the end id.
    Returns the manifest, one row per written file set: path, n_docs, n_tokens, width and ``base``,
    the number of tokens before it. A task that is run again writes files of its own; the
    manifest names only those of the attempt that counted.
    """
    width = 2 if max(vocabulary_size(tokenizer), end_id + 1) <= 1 << 16 else 4
    filesystem, inside = files.resolve(folder)
    filesystem.create_dir(inside, recursive=True)

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for part, texts in text_blocks(batches, "text"):
            if encoder is None:
                encoder = shared_encoder(tokenizer, end_id)
                target, at = files.resolve(files.join(folder, uuid.uuid4().hex))
                out = {k: target.open_output_stream(f"{at}.{k}") for k in ("ids", "offsets", "docs")}
                n_docs = n_tokens = 0
                first = part["doc_id"][0].as_py()
            ids, counts = encoder.encode_flat(texts)
            out["ids"].write(ids.astype(f"<u{width}").tobytes())
            starts = n_tokens + np.r_[0, np.cumsum(counts)]
            out["offsets"].write(starts[:-1].astype("<i8").tobytes())
            out["docs"].write(pc.fill_null(part["doc_id"], NO_ID).to_numpy(zero_copy_only=False).astype("<i8").tobytes())
            n_docs, n_tokens = n_docs + len(texts), int(starts[-1])
        if encoder is not None:
            out["offsets"].write(np.array([n_tokens], "<i8").tobytes())
            for stream in out.values():
                stream.close()
            name = at.rsplit("/", 1)[-1]
            yield pa.RecordBatch.from_pylist([{"first_doc": first, "name": name, "n_docs": n_docs, "n_tokens": n_tokens}], schema=shape)

    shape = pa.schema([("first_doc", pa.int64()), ("name", pa.string()), ("n_docs", pa.int64()), ("n_tokens", pa.int64())])
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    written = stored(ordered.mapInArrow(write, "first_doc long, name string, n_docs long, n_tokens long"), "token-manifest")
    # One row per file, so one task can sum them.
    before = Window.orderBy(F.col("first_doc").asc_nulls_first(), "name").rowsBetween(Window.unboundedPreceding, -1)
    return written.select(
        F.concat(F.lit(folder.rstrip("/") + "/"), "name").alias("path"),
        "n_docs",
        "n_tokens",
        F.lit(width).alias("width"),
        F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("base"),
    )


def open_array(path: str, dtype: str) -> np.ndarray:
    """A numpy view of a file: memory-mapped if it is local, else read."""
    filesystem, at = files.resolve(path)
    if filesystem.get_file_info(at).size == 0:
        return np.empty(0, dtype)
    if filesystem.type_name == "local":
        return np.memmap(at, dtype, "r")
    with filesystem.open_input_file(at) as source:
        return np.frombuffer(source.read(), dtype)


def read_token_files(spark: SparkSession, manifest: DataFrame) -> DataFrame:
    """Every document in the files: doc_id, start (tokens before it), n_tokens, ids_crc32.

    ``ids_crc32`` is the checksum of the ids as little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for f in batch.to_pylist():
                ids = open_array(f["path"] + ".ids", f"<u{f['width']}")
                at = open_array(f["path"] + ".offsets", "<i8")
                docs = open_array(f["path"] + ".docs", "<i8")
                first = 0
                while first < len(docs):
                    last = max(first + 1, int(np.searchsorted(at, at[first] + READ_TOKENS, "right")) - 1)
                    block = memoryview(ids[at[first] : at[last]].astype("<u4").tobytes())
                    cuts = (at[first : last + 1] - at[first]) * 4
                    own = np.array(docs[first:last])
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(own, mask=own == NO_ID),
                            pa.array(at[first:last] + f["base"]),
                            pa.array(np.diff(at[first : last + 1])),
                            pa.array([zlib.crc32(block[a:b]) for a, b in zip(cuts, cuts[1:])], pa.int64()),
                        ],
                        ["doc_id", "start", "n_tokens", "ids_crc32"],
                    )
                    first = last

    n = max(1, manifest.count())
    return manifest.repartition(n).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
