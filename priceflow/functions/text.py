"""String trimming, matching and name normalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property. Spark's built-in trim removes only ASCII spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trim_whitespace(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def whole(pattern: str) -> str:
    """Anchor a regex to the full string, allowing surrounding whitespace. Group 1 captures `pattern`."""
    return rf"(?U)^\s*+({pattern})\s*+\z"


def extract_full_match(text: Column | str, pattern: str) -> Column:
    """Return the trimmed text if it fully matches the pattern, otherwise null."""
    return F.nullif(F.regexp_extract(text, whole(pattern), 1), F.lit(""))


def name_key(text: Column | str) -> Column:
    """Trim and lowercase a name for use as a join or lookup key."""
    return F.lower(trim_whitespace(text))


def is_not_blank(text: Column | str) -> Column:
    """Check whether the text contains a non-whitespace character. Return false for null."""
    return F.coalesce(trim_whitespace(text) != "", F.lit(False))


def compact_name(text: Column | str) -> Column:
    """Lowercase a name and remove whitespace and hyphens, which often vary between spellings."""
    return F.translate(F.lower(text), WHITE_SPACE + "-", "")


def says_true(text: Column | str) -> Column:
    """Check whether a manually entered flag is "true", ignoring case. All other values, including null, are false."""
    return name_key(text).eqNullSafe("true")
