"""Safely embed identifiers and literals in Spark SQL expressions."""

from collections.abc import Iterable


def quoted(name: str) -> str:
    """Quote a column name as an identifier. Names from CSV headers may contain any character."""
    return "`" + name.replace("`", "``") + "`"


def column_list(names: Iterable[str]) -> str:
    """Format column names as a comma-separated list of quoted identifiers."""
    return ", ".join(map(quoted, names))


def literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def number(value: float) -> str:
    """Format a double literal without loss of precision, including NaN and infinities."""
    return f"double('{float(value)!r}')"


def is_in(value: str, choices: Iterable[str]) -> str:
    """Build an ``IN`` predicate, or ``false`` if ``choices`` is empty."""
    in_list = ", ".join(choices)
    return f"{value} IN ({in_list})" if in_list else "false"


def all_not_null(*names: str) -> str:
    """Build a predicate that is true when all the named columns are non-null."""
    return " AND ".join(f"{quoted(name)} IS NOT NULL" for name in names)


def concat_matching_names(conditions: dict[str, str]) -> str:
    """Concatenate the names whose conditions are true, comma-separated and in the given order."""
    name_exprs = ", ".join(
        f"IF({condition}, {literal(name)}, NULL)"
        for name, condition in conditions.items()
    )
    return f"concat_ws(',', {name_exprs})"


def ratio(numerator: str, denominator: str) -> str:
    """Divide in double precision, returning null when the denominator is 0."""
    return f"try_divide(double({numerator}), double({denominator}))"
