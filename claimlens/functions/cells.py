"""Numeric parsing for raw filing cells, which may contain suppression markers, formatting or invalid text."""

from claimlens.functions.sql import text, string_literals
from claimlens.functions.strings import trim_whitespace

# Maps each missing-value reason to the markers that filers use for it.
SUPPRESSION_MARKERS = {
    "not_available": ("*",),
    "suppressed_small_cell": ("**",),
    "not_required": ("***",),
    "not_applicable": ("N/A", "N/a", "n/A", "n/a", "NA", "Na", "nA", "na"),
    "blank": ("", "nan", "NaN", "None"),
}

# Quality log categories for cells without a valid count.
FLAG_TYPES = (*SUPPRESSION_MARKERS, "negative")

# Spark's cast also accepts 1d, 2f, 0x1p3, NaN and inf, so validate against this pattern before casting.
_DECIMAL_PATTERN = (
    r"r'^[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z'"
)

# Nearly every cell is one of these markers or a plain count: digits and separators, short enough not to overflow.
_COMMON_MARKERS = "'N/A', '*', '**'"
_PLAIN_COUNT_PATTERN = r"r'^[0-9][0-9,]{0,17}+\.?+[0-9]{0,17}+\z'"

_INFINITY = "double('inf')"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"IF(abs({value}) < {_INFINITY}, {value}, NULL)"


def is_plain_count(cell: str) -> str:
    """Check whether the cell is a plain count eligible for fast-path parsing."""
    return f"{cell} RLIKE {_PLAIN_COUNT_PATTERN}"


def is_flagged(cell: str) -> str:
    """Check whether the cell is a suppression marker; return null for a null cell."""
    markers = string_literals(
        marker for group in SUPPRESSION_MARKERS.values() for marker in group
    )
    return f"({_starts_without_digit(cell)} AND {trim_whitespace(cell)} IN ({markers}))"


def parse_flag(cell: str) -> str:
    """Return the label for the cell's suppression marker, or null if it has none."""
    # Avoid str_to_map: its first use makes the JVM build Spark's ICU case tables, which takes seconds.
    map_entries = ", ".join(
        string_literals([marker, label])
        for label, group in SUPPRESSION_MARKERS.items()
        for marker in group
    )
    raw_lookup, trimmed_lookup = (
        f"try_element_at(map({map_entries}), {marker})"
        for marker in (cell, trim_whitespace(cell))
    )
    return f"IF({_starts_without_digit(cell)}, coalesce({raw_lookup}, {trimmed_lookup}), NULL)"


def decimal_number(value: str) -> str:
    """Trim and parse a finite double with optional sign, decimal point and exponent; return null if invalid."""
    return _parse_decimal_if(value, f"abs(n) < {_INFINITY}")


def parse_number(cell: str) -> str:
    """Parse a possibly negative number after stripping commas, dollar signs, percent signs and double quotes."""
    return decimal_number(_strip_formatting(cell))


def parse_count(cell: str) -> str:
    """Parse a non-negative count, or return null. Markers become null because 0 would distort every rate."""
    return _parse_with_fast_path(
        cell,
        f"abs({_parse_decimal_if(_strip_formatting(cell), f'n >= 0 AND n < {_INFINITY}')})",
    )


def encode_cell(cell: str) -> str:
    """Encode a cell as one number: its :func:`parse_count` value, -1, -2, ... for ``FLAG_TYPES``, otherwise null."""
    flag_codes = {
        flag_type: f"{-1 - index}D" for index, flag_type in enumerate(FLAG_TYPES)
    }
    map_entries = ", ".join(
        f"{text(marker)}, {flag_codes[flag_type]}"
        for flag_type, group in SUPPRESSION_MARKERS.items()
        for marker in group
    )
    raw_lookup, trimmed_lookup = (
        f"try_element_at(map({map_entries}), {marker})"
        for marker in (cell, trim_whitespace(cell))
    )
    number = f"transform(array({parse_number(cell)}), signed -> IF(signed < 0, {flag_codes['negative']}, abs(signed)))[0]"
    return (
        f"IF({cell} IS NULL, NULL, "
        f"IF({is_plain_count(cell)}, double(replace({cell}, ',')), coalesce({raw_lookup}, {trimmed_lookup}, {number})))"
    )


def decode_flag_index(encoded: str) -> str:
    """Decode an :func:`encode_cell` value to its ``FLAG_TYPES`` index, or null if it is not a flag."""
    return f"IF({encoded} < 0, int(-1 - {encoded}), NULL)"


def whole_number(cell: str) -> str:
    """Parse an ID as BIGINT, accepting ``400018`` and its spreadsheet forms ``400018.0`` and ``4.00018E5``."""
    is_plain_integer = rf"{trim_whitespace(cell)} RLIKE r'^[+-]?[0-9]+(\.0*)?\z'"
    integer_part = f"substring_index({trim_whitespace(cell)}, '.', 1)"
    scientific = _parse_decimal_if(cell, "n = rint(n)")
    return f"IF({is_plain_integer}, try_cast({integer_part} AS BIGINT), try_cast({scientific} AS BIGINT))"


def _parse_with_fast_path(cell: str, fallback: str) -> str:
    """Parse common markers and plain counts cheaply, using ``fallback`` for other cells that contain a digit."""
    return (
        f"CASE WHEN {cell} IN ({_COMMON_MARKERS}) THEN NULL "
        f"WHEN {is_plain_count(cell)} THEN double(replace({cell}, ',')) "
        f"WHEN {cell} RLIKE '[0-9]' THEN {fallback} END"
    )


def _starts_without_digit(cell: str) -> str:
    """Cheaply check that the cell has no leading digit, so most cells skip trimming. ``:`` follows ``9`` in ASCII."""
    return f"({cell} < '0' OR {cell} >= ':')"


def _strip_formatting(cell: str) -> str:
    return f"translate({cell}, ',$\"%', '')"


def _parse_decimal_if(value: str, condition: str) -> str:
    """Parse the string as a number ``n`` and return it if ``condition`` holds, otherwise null.

    The single-element array avoids parsing twice. Its lambda also makes Spark generate a separate method per cell;
    fused into one whole-stage codegen method, 32 cells exceed the JVM's JIT size limit and run at half the speed.
    """
    return f"get(filter(array(double(regexp_substr({trim_whitespace(value)}, {_DECIMAL_PATTERN}))), n -> {condition}), 0)"
