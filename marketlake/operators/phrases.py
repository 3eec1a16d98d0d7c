"""Words and runs of words in short texts, as columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def spaced_words(text: Column | str) -> Column:
    """The lower-cased words of a text with one space between them; words end at spaces, tabs and line breaks."""
    return F.trim(F.regexp_replace(F.lower(text), r"[ \t\r\n]+", " "))


def word_runs(text: str, lengths: list[int]) -> Column:
    """Every run of consecutive words of the given lengths in a column of spaced words, each once."""
    words = F.split(text, " ")

    def of_length(n: int) -> Column:
        starts = F.sequence(F.lit(1), F.size(words) - n + 1)
        return F.when(F.size(words) >= n, F.transform(starts, lambda i: F.array_join(F.slice(words, i, n), " ")))

    runs = F.array(*[of_length(n) for n in lengths]).cast("array<array<string>>")
    return F.array_distinct(F.flatten(F.array_compact(runs)))
