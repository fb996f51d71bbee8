"""Numeric parsing for dirty columns. Invalid values become null instead of raising an error."""

from collections.abc import Iterable

_INTEGER = r"^[+-]?[0-9]+\z"
# Capture groups: signed integer part, sign, integer digits, fractional digits and exponent.
_DECIMAL = r"(?U)^\s*(([+-]?)(?=[.]?[0-9])([0-9]*+))[.]?([0-9]*)(?:[eE]([+-]?[0-9]{1,3}))?\s*\z"


def nan_to_null(number: str) -> str:
    """Replace NaN with null, since Spark would otherwise count NaN as a value."""
    return f"nanvl({number}, NULL)"


def finite_or_null(number: str) -> str:
    """Replace NaN and positive or negative infinity with null."""
    return f"if(abs({number}) < double('inf'), {number}, NULL)"


def truncated(number: str) -> str:
    """A double without its fraction; null for NaN and beyond 64 bits."""
    # The cast alone would clamp 2 ** 63 to the maximum bigint.
    return f"if({number} < {2**63}D, try_cast({number} AS bigint), NULL)"


def parse_integer_part(text: str) -> str:
    """Parse the integer part of a string like ' 7', '07' or '7.9' with full bigint precision."""
    # Truncate or zero-pad the digits at the decimal point. Two leading zeros keep the result numeric.
    digits = f"regexp_replace({text}, r'{_DECIMAL}', '$200$3$4')"
    exponent = f"try_cast(regexp_extract({text}, r'{_DECIMAL}', 5) AS int)"
    decimal_pos = (
        f"length(regexp_extract({text}, r'{_DECIMAL}', 1)) + coalesce({exponent}, 0)"
    )
    return f"""try_cast(CASE
        WHEN {text} RLIKE r'{_INTEGER}' THEN {text}
        WHEN {text} RLIKE r'{_DECIMAL}' THEN rpad({digits}, 2 + greatest({decimal_pos}, 0), '0')
        END AS bigint)"""


def parse_strict_integer(text: str, data_type: str = "bigint") -> str:
    """Cast an optionally signed string of digits to the given integer type; otherwise null."""
    return f"if({text} RLIKE r'{_INTEGER}', try_cast({text} AS {data_type}), NULL)"


def widened(integer: str) -> str:
    """Widen a bigint to a decimal so that sums and differences cannot overflow."""
    return f"CAST({integer} AS decimal(20))"


def total(integers: Iterable[str]) -> str:
    """The sum of several bigints; null if one is null or the sum is beyond 64 bits."""
    return f"try_cast({' + '.join(map(widened, integers))} AS bigint)"


def nanos_to_seconds(nanoseconds: str) -> str:
    """Convert a duration from nanoseconds to seconds."""
    return f"(({nanoseconds}) / 1e9)"
