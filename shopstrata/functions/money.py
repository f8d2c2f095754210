"""Exact arithmetic for monetary amounts.

Amounts are stored as doubles, and floating-point sums depend on the order of addition. Reports
therefore sum them as decimals and cast only the final total back to a double.
"""


def to_cents(amount: str) -> str:
    """Cast an amount to a decimal with two places, rounding half away from zero.

    Null, NaN and magnitudes of 1e16 or more become 0, so one bad value cannot invalidate a total.
    """
    return f"coalesce(try_cast({amount} AS DECIMAL(18, 2)), 0)"


def exact_sum(amount: str) -> str:
    """Sum amounts as decimals, for use in further arithmetic."""
    return f"sum({to_cents(amount)})"


def sum_as_double(amount: str) -> str:
    """Sum amounts as decimals and cast the total to a double for reporting."""
    return f"double({exact_sum(amount)})"
