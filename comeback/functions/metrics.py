"""SQL expressions for probabilities and classification metrics."""

from collections.abc import Sequence
from fractions import Fraction

DECISION_THRESHOLD = 0.5

# A model gets the first grade whose ROC AUC threshold it strictly exceeds.
QUALITY_GRADES = ((0.9, "good"), (0.8, "fair"), (0.7, "not great"))
LOWEST_GRADE = "poor"


def double_literal(value: float) -> str:
    """Format a number as an exact DOUBLE literal, since SQL parses a bare `0.1` as DECIMAL."""
    return f"({float(value)!r}D)"


def finite_or_null(value: str) -> str:
    """Replace infinite and NaN values with null."""
    return f"IF(abs({value}) < DOUBLE('inf'), {value}, NULL)"


def as_decimal(count: str) -> str:
    """Cast a count to DECIMAL so that multiplying two counts cannot overflow or lose precision."""
    return f"CAST({count} AS DECIMAL(19, 0))"


def sigmoid(log_odds: str) -> str:
    """Convert log-odds to a probability."""
    return f"(1 / (1 + exp(-({log_odds}))))"


def predicted_class(probability: str, threshold: float = DECISION_THRESHOLD) -> str:
    """Return 1 if the probability is strictly above the threshold, otherwise 0."""
    return f"IF({probability} > {double_literal(threshold)}, 1L, 0L)"


def log_loss(log_odds: str, label: str) -> str:
    """Compute the log loss from log-odds, remaining numerically stable for tiny probabilities."""
    negative_margin = f"IF({label} = 1, -({log_odds}), {log_odds})"
    return f"(greatest({negative_margin}, 0) + log1p(exp(-abs({log_odds}))))"


def log_sum_exp(log_values: Sequence[str]) -> str:
    """Compute log(sum(exp(x))), even when the individual terms would underflow a double."""
    max_log = f"array_max(array({', '.join(log_values)}))"
    return (
        f"({max_log} + ln({' + '.join(f'exp({x} - {max_log})' for x in log_values)}))"
    )


def model_quality(auc: str) -> str:
    """Map a ROC AUC to a quality grade. Null maps to the lowest grade."""
    when_clauses = " ".join(
        f"WHEN {auc} > {double_literal(bound)} THEN '{grade}'"
        for bound, grade in QUALITY_GRADES
    )
    return f"CASE {when_clauses} ELSE '{LOWEST_GRADE}' END"


def ceil_percent_of(count: str, percent: float) -> str:
    """Compute a percentage of a count, rounded up.

    Uses integer arithmetic because floating-point error would round 7% of 100 up to 8.
    """
    if not 0 < percent <= 100:
        raise ValueError(f"percent must be above 0 and at most 100, not {percent}")
    fraction = Fraction(percent).limit_denominator(10**6) / 100
    dividend = (
        f"{as_decimal(count)} * {fraction.numerator} + {fraction.denominator - 1}"
    )
    return f"(({dividend}) DIV {fraction.denominator})"
