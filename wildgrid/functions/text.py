"""Strict parsers for numbers, names and dates in the source feeds' free-text fields."""

# A plain cast would also accept 'NaN', 'Infinity', '1d' and hexadecimal floats.
DECIMAL_NUMERAL = r"\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"
INTEGER_NUMERAL = r"\A *[+-]?[0-9]+ *\z"

# Marker that observers use for a species that was present but not counted.
PRESENT_NOT_COUNTED = "X"


def blank_to_null(text: str) -> str:
    """Convert an empty string to null, since text files cannot distinguish the two."""
    return f"nullif({text}, '')"


def parse_decimal(text: str) -> str:
    """Parse a decimal string as a double, returning null for any other input."""
    return f"if({text} RLIKE r'{DECIMAL_NUMERAL}', try_cast({text} AS double), NULL)"


def parse_bird_count(text: str) -> str:
    """Parse a count as a 32-bit integer: 1 if present but not counted, null if invalid."""
    return f"""CASE
        WHEN {text} = '{PRESENT_NOT_COUNTED}' THEN 1
        WHEN {text} RLIKE r'{INTEGER_NUMERAL}' THEN try_cast({text} AS int)
    END"""


def binomial(name: str) -> str:
    """Extract the genus and species from a name, dropping any trailing subspecies or author."""
    return f"substring_index({name}, ' ', 2)"


def extract_date(text: str) -> str:
    """Extract the ``YYYY-MM-DD`` prefix of a date, timestamp or date range string."""
    return f"substring({text}, 1, 10)"
