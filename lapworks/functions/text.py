"""String normalisation for names and codes."""

# Code points with the Unicode White_Space property.
_WHITE_SPACE_CODES = (
    *range(0x0009, 0x000E),
    0x0020,
    0x0085,
    0x00A0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODES))


def strip_whitespace(text: str) -> str:
    """Strip leading and trailing Unicode whitespace. Spark's `trim` only removes ASCII spaces."""
    # Few values are padded, and checking the first and last characters is far cheaper than trimming.
    is_padded = " OR ".join(
        f"contains('{WHITE_SPACE}', substr({text}, {pos}, 1))" for pos in (1, -1)
    )
    return f"if({is_padded}, btrim({text}, '{WHITE_SPACE}'), {text})"


def normalise_code(text: str) -> str:
    """Trim and upper-case a code for comparison."""
    return f"upper({strip_whitespace(text)})"


def normalise_code_or_default(text: str, default: str) -> str:
    """Normalise a code, falling back to `default` if the result is null or empty."""
    return f"coalesce(nullif({normalise_code(text)}, ''), '{default}')"
