"""The fixed movie-genre vocabulary and expressions that look genres up in it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 19 genre names of the movie catalog, in vocabulary order (index 0 .. 18).
GENRE_VOCABULARY = [
    "Film-Noir", "Action", "Adventure", "Horror", "Romance", "War", "Comedy", "Western",
    "Documentary", "Sci-Fi", "Drama", "Thriller", "Crime", "Fantasy", "Animation", "IMAX",
    "Mystery", "Children", "Musical",
]


def vocab_position(col: str | Column, vocab: list[str] = GENRE_VOCABULARY) -> Column:
    """0-based position of an exact, case-sensitive match in ``vocab``; -1 when absent."""
    c = F.col(col) if isinstance(col, str) else col
    arr = F.array(*[F.lit(v) for v in vocab])
    return (F.coalesce(F.array_position(arr, c), F.lit(0)) - 1).cast("int")


def canonical_genre(token: str | Column, vocab: list[str] = GENRE_VOCABULARY) -> Column:
    """Vocabulary spelling of a token matched after trimming, ignoring case; null if unknown."""
    t = F.lower(F.trim(F.col(token) if isinstance(token, str) else token))
    lowered = F.array(*[F.lit(v.lower()) for v in vocab])
    spelled = F.array(*[F.lit(v) for v in vocab])
    pos = F.array_position(lowered, t)
    return F.when(pos > 0, F.element_at(spelled, pos.cast("int")))
