"""Calendar periods. Only date arithmetic is used, so the session time zone has no effect."""

PERIODS = ("day", "week", "month", "quarter", "year")

_MONTHS_PER_PERIOD = {"month": 1, "quarter": 3, "year": 12}


def validate_period(period: str) -> None:
    """Reject an unknown period, for which Spark's `trunc` would silently return null."""
    if period not in PERIODS:
        raise ValueError(
            f"unknown period {period!r}; choose one of {', '.join(PERIODS)}"
        )


def period_start(date_expr: str, period: str) -> str:
    """Return the first day of the period containing `date_expr`. Weeks start on Monday."""
    validate_period(period)
    return date_expr if period == "day" else f"trunc({date_expr}, '{period}')"


def period_end(date_expr: str, period: str) -> str:
    """Return the last day of the period containing `date_expr`."""
    start = period_start(date_expr, period)
    if period in _MONTHS_PER_PERIOD:
        return f"date_sub(add_months({start}, {_MONTHS_PER_PERIOD[period]}), 1)"
    return f"date_add({start}, 6)" if period == "week" else start


def month_label(date_expr: str) -> str:
    """Format `date_expr` as an English month abbreviation and year, e.g. Apr-2025."""
    return f"concat(monthname({date_expr}), '-', lpad(CAST(year({date_expr}) AS STRING), 4, '0'))"
