"""Parsing of raw edge-list lines into fields, validity and integer ids.

A line is valid when, trimmed of blanks, it is not empty, does not start with
'#', and splitting it on runs of space, tab or comma gives at least two fields
whose first two are base-10 integers (optional leading '-') within 64 bits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sociable.functions.columns import trim_blanks

# Field separators: runs of space, tab or comma.
SEPARATOR_PATTERN = "[ \t,]+"
# A base-10 integer with an optional leading minus sign.
INTEGER_PATTERN = "^-?[0-9]+$"
# The integer that is a whole field, up to the next separator or the end; a line break may follow its digits.
_WHOLE_FIELD = "(-?[0-9]+)\r?\n?(?:[ \t,]|$)"


def line_fields(line: Column | str) -> Column:
    """Array of the fields of a trimmed line."""
    return F.split(trim_blanks(line), SEPARATOR_PATTERN)


def integer_field(line: Column | str, index: int, type_name: str = "bigint") -> Column:
    """Field ``index`` of a line as an integer of ``type_name``; null when absent, malformed or out of range.

    One search of the line finds the field. Queries that filter on fields repeat
    their expressions, so splitting the line for each would take most of the time.
    """
    before = f"[^ \t,]*{SEPARATOR_PATTERN}" + f"[^ \t,]+{SEPARATOR_PATTERN}" * (index - 1) if index else ""
    return F.regexp_extract(trim_blanks(line), f"^{before}{_WHOLE_FIELD}", 1).try_cast(type_name)


def valid_line(line: Column | str) -> Column:
    """True for a valid edge line, false otherwise (never null)."""
    return integer_field(line, 0).isNotNull() & integer_field(line, 1).isNotNull()
