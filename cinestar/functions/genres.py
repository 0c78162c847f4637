"""Genre lists are pipe-delimited strings, split only when a report needs them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def genre_tokens(genres: Column | str) -> Column:
    """Array of genre tokens: the pieces between every ``|``, untrimmed and case-kept.

    Empty pieces (leading, inner or trailing pipes) are tokens ``''`` and repeats
    stay. NULL or ``''`` genres give NULL, so ``explode`` yields no row for them.
    The separator is the regex ``[|]`` because a bare ``|`` would split every
    character; limit ``-1`` keeps trailing empty pieces.
    """
    genres = F.col(genres) if isinstance(genres, str) else genres
    return F.when(genres != F.lit(""), F.split(genres, "[|]", -1))
