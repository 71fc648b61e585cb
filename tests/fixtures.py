"""Small invented tables with the odd cases the cleaning and ranking rules must handle."""

from __future__ import annotations

from reelrank import schemas

# Invented catalogue rows: trailing articles, a title without a year, a foreign
# article that stays put, blanks around a pipe, null genres.
MOVIES = [
    (1, "Quiet Harbor, The (1995)", "Drama|Crime"),
    (2, "Quiet Harbor (1995)", "Crime|Drama"),
    (3, "Odd Orbit, An (2001)", "Sci-Fi"),
    (4, "Nameless", "(no genres listed)"),
    (5, "Lune, La (Moon, The) (2002)", "Sci-Fi| Drama"),
    (6, "Far Future (2010)", None),
]

TAGS = [
    (10, 1, "Noir", 990000000),
    (11, 1, " slow burn |noir", 990000001),
    (12, 2, "noir", 990000002),
    (13, 3, "", 990000003),
    (14, 3, None, 990000004),
]

RATINGS = [
    (1, 1, 5.0, 991360000),
    (1, 2, 5.0, 1000000000),
    (1, 3, 3.0, 1000000000),
    (2, 3, 2.5, 900000000),
]

CANDIDATES = [(1, 1, 4.0), (1, 3, 3.0), (1, 4, 4.5), (1, 5, 2.0), (1, 6, 5.0)]


def frames(spark):
    return (spark.createDataFrame(RATINGS, schemas.RATINGS),
            spark.createDataFrame(MOVIES, schemas.MOVIES),
            spark.createDataFrame(TAGS, schemas.TAGS),
            spark.createDataFrame(CANDIDATES, "user_id long, item_id long, score double"))
