"""Lenient parsing of source strings: malformed values become null instead of raising an error.

Values in the standard format take a fast path to Spark's cast. Only the rest are normalised first.
"""

_INTEGER = r"\A\s*([+-]?\d+)(?:\.\d*)?\s*\z"
_NUMBER = r"(?i)\A\s*[+-]?(?:(?:\d++\.?\d*+|\.\d+)(?:e[+-]?\d+)?|nan|inf|infinity)\s*\z"
_DATE = r"(?!0000)\d{4}(?:-\d\d?){0,2}"
_TIME = r"[ T]\d\d?(?::\d\d?){0,2}(?:\.\d*)?"
_TIMEZONE = r"\s*+(?:Z|UTC|GMT)?(?:[+-]\d\d?(?::?\d\d)?)?"
_STANDARD_TIMESTAMP = r"\A[1-9]\d{3}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_TIMESTAMP = rf"(?s)\A(?:\s*+({_DATE})(?:({_TIME}){_TIMEZONE})?\s*+|.*)\z"


def _ends_in_digit(text: str) -> str:
    return f"contains('0123456789', substring({text}, -1))"


def parse_int(text: str) -> str:
    """Parse a 32-bit integer, truncating any fraction: '40.0' becomes 40 and '-3.7' becomes -3."""
    is_standard_format = f"{_ends_in_digit(text)} AND NOT contains({text}, '.')"
    integer_part = f"nullif(regexp_extract({text}, r'{_INTEGER}', 1), '')"
    return f"try_cast(IF({is_standard_format}, {text}, {integer_part}) AS INT)"


def parse_double(text: str) -> str:
    """Parse a double, accepting exponents, NaN and Infinity, but not Java type suffixes as in '15d'."""
    should_cast = f"{_ends_in_digit(text)} OR {text} RLIKE r'{_NUMBER}'"
    return f"try_cast(IF({should_cast}, {text}, NULL) AS DOUBLE)"


def parse_timestamp(text: str) -> str:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as a ``TIMESTAMP_NTZ``.

    Also accepts a 'T' separator, unpadded fields and omitted trailing fields. Any time zone
    offset is ignored.
    """
    is_standard_format = f"{text} RLIKE r'{_STANDARD_TIMESTAMP}'"
    normalized = f"nullif(regexp_replace({text}, r'{_TIMESTAMP}', '$1$2'), '')"
    return f"try_cast(IF({is_standard_format}, {text}, {normalized}) AS TIMESTAMP_NTZ)"


_PARSERS = {"int": parse_int, "double": parse_double, "timestamp_ntz": parse_timestamp}


def parse(text: str, data_type: str) -> str:
    """Parse text as 'int', 'double' or 'timestamp_ntz', or return it unchanged for 'string'."""
    if data_type == "string":
        return text
    if data_type not in _PARSERS:
        raise ValueError(f"no parser for type {data_type!r}")
    return _PARSERS[data_type](text)
