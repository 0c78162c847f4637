"""Helpers shared by the operators that read whole texts in Arrow batches."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc

#: Characters handled at once; one longer text is handled alone.
BLOCK_CHARS = 4_000_000

#: Before a single space that stands between two other characters. The tokenizers used here never
#: join what lies on both sides, so the parts can be encoded one by one.
BEFORE_WORD = re.compile(r"(?<=\S)(?= \S)")


def text_blocks(batches: Iterable[pa.RecordBatch], column: str, limit: int = BLOCK_CHARS) -> Iterator[tuple[pa.RecordBatch, list[str | None]]]:
    """Rows with their texts, in blocks of about ``limit`` characters."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).to_pylist()
        first, size = 0, 0
        for i, n in enumerate(lengths):
            if size and size + (n or 0) > limit:
                part = batch.slice(first, i - first)
                yield part, part[column].to_pylist()
                first, size = i, 0
            size += n or 0
        if first < batch.num_rows:
            part = batch.slice(first)
            yield part, part[column].to_pylist()


class WordCache:
    """What a function returns for each distinct word, kept for at most ``size`` words.

    Natural text repeats its words, so most of the work of a tokenizer is a lookup.
    ``compute`` takes a list of words and returns a value for each.
    """

    def __init__(self, compute: Callable[[list[str]], Iterable], size: int = 400_000, longest: int = 64):
        self.compute, self.size, self.longest, self.known = compute, size, longest, {}

    def of(self, texts: list[list[str]]) -> list[list]:
        """For each list of words, the list of their values."""
        known = self.known
        missing = list(set().union(*texts).difference(known))
        if len(known) + len(missing) > self.size:
            known.clear()
            missing = list(set().union(*texts))
        known.update(zip(missing, self.compute(missing)))
        found = [[known[w] for w in words] for words in texts]
        for w in missing:
            if len(w) > self.longest:
                del known[w]
        return found
