"""Catalogue text rules as JVM-side column expressions (no Python per row)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A release year is four ASCII digits in round brackets: "(1995)".
WHITE_SPACE = " \t\n\x0b\x0c\r"
YEAR_GROUP = r"\((\d{4})\)"
# Every bracketed year, together with the white space directly before it, is cut from the title.
YEAR_WITH_LEADING_BLANKS = r"\s*\(\d{4}\)"
# A trailing English article after a comma and one white-space character, at the very end.
TRAILING_ARTICLE = r"(?s)^(.*),\s(The|An|A)\z"
# Item pages are linked as this prefix followed by the decimal item id.
DEFAULT_LINK_PREFIX = "https://movielens.org/movies/"


def release_year(title: Column) -> Column:
    """Digits of the first bracketed four-digit year as int, else null."""
    return F.regexp_extract(title, YEAR_GROUP, 1).try_cast("int")


def strip_years(title: Column) -> Column:
    """Remove every bracketed year and the blanks before it; nothing else changes."""
    return F.regexp_replace(title, YEAR_WITH_LEADING_BLANKS, "")


def front_article(title: Column) -> Column:
    """Move a trailing ', The' / ', An' / ', A' to the front (case-sensitive)."""
    return F.regexp_replace(title, TRAILING_ARTICLE, "$2 $1")


def clean_title(title: Column) -> Column:
    return front_article(strip_years(title))


def normalized_genres(genres: Column) -> Column:
    """Lower-case, split on '|', trim, sort by code point, join with spaces; '' for null or empty.

    Repeated and empty elements are kept, as the catalogue rule asks.
    """
    pieces = F.transform(F.split(F.lower(genres), r"\|"), lambda x: F.btrim(x, F.lit(WHITE_SPACE)))
    return F.when(genres.isNull() | (genres == ""), F.lit("")).otherwise(
        F.array_join(F.sort_array(pieces), " "))


def is_keyword(word: Column) -> Column:
    """Only letters of any script: a hyphen, digit, apostrophe or bracket disqualifies."""
    return word.rlike(r"^\p{L}+$")


def is_json_object(text: Column) -> Column:
    """Whether a text holds exactly one JSON object and nothing after it.

    A JSON reader stops where a value ends.  What follows the object can only be a comma or
    nothing if the text also reads as part of an array and as part of an object, and then
    their lengths tell whether it was a comma.
    """
    element = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    fields = F.size(F.json_object_keys(F.concat(F.lit('{"text":'), text, F.lit("}"))))
    return F.coalesce(F.json_object_keys(text).isNotNull() & (element == 1) & (fields == 1), F.lit(False))
