"""Text clean-up expressions for labels that arrive wrapped or hyphenated."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A line break as stored in sheets and CSV fields: CR LF or a lone LF.
LINE_BREAK = r"\r?\n"


def unwrap_text(text: Column) -> Column:
    """Rejoin words hyphenated at a line break, then turn other breaks into spaces.

    ``occupa-<CR LF>tions`` becomes ``occupations``; ``non-farm<LF>work``
    becomes ``non-farm work``. Hyphens that are not followed by a break stay.
    """
    return F.regexp_replace(F.regexp_replace(text, r"-" + LINE_BREAK, ""), LINE_BREAK, " ")


def breaks_to_spaces(text: Column) -> Column:
    """Replace each CR LF, and each lone LF, by one space."""
    return F.regexp_replace(text, LINE_BREAK, " ")


def remove_all(text: Column, pattern: str) -> Column:
    """Delete every match of a regular expression."""
    return F.regexp_replace(text, pattern, "")


def is_blank(text: Column) -> Column:
    """True for NULL, the empty string and text of only white space."""
    return text.isNull() | text.rlike(r"^\s*\z")
