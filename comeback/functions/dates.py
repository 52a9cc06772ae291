"""Date expressions that are independent of the session time zone."""

SECONDS_PER_DAY = 86_400


def parse_day(date_str: str) -> str:
    """Parse an eight-digit yyyyMMdd string as a date, returning null for any other input."""
    iso_date = f"concat_ws('-', left({date_str}, 4), substr({date_str}, 5, 2), right({date_str}, 2))"
    return rf"IF({date_str} RLIKE r'^[0-9]{{8}}\z', try_cast({iso_date} AS DATE), NULL)"


def floor_div(dividend: str, divisor: int) -> str:
    """Divide integers exactly, rounding toward negative infinity."""
    return f"(({dividend}) DIV {divisor} - IF(({dividend}) % {divisor} < 0, 1, 0))"


def format_day(epoch_day: str) -> str:
    """Format a number of days since the Unix epoch as yyyyMMdd."""
    return f"replace(CAST(date_from_unix_date(CAST({epoch_day} AS INT)) AS STRING), '-', '')"
