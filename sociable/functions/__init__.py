"""Column expressions shared by the operators; all are Spark built-ins."""

from sociable.functions.columns import (
    BLANKS,
    canonical_pair,
    clean_age,
    half_up_count,
    md5_bucket,
    normalize_label,
    normalize_role,
    xml_escape,
)
from sociable.functions.lines import INTEGER_PATTERN, SEPARATOR_PATTERN, line_fields, valid_line

__all__ = [
    "BLANKS",
    "INTEGER_PATTERN",
    "SEPARATOR_PATTERN",
    "canonical_pair",
    "clean_age",
    "half_up_count",
    "line_fields",
    "md5_bucket",
    "normalize_label",
    "normalize_role",
    "valid_line",
    "xml_escape",
]
