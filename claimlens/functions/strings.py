"""String normalization for manually entered spreadsheet values."""

from claimlens.functions.sql import text

# Every character with the Unicode White_Space property. Spark's default trim removes only U+0020.
_WHITE_SPACE_CODE_POINTS = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODE_POINTS))

BYTE_ORDER_MARK = chr(0xFEFF)

# Fast path for already normalized codes and labels: matching is much cheaper than trimming and converting case.
_CLEAN_CODE_PATTERN = r"r'^[A-Z]++\z'"
_CLEAN_LABEL_PATTERN = r"r'^[A-Z][a-z]*+(?: [A-Z][a-z]*+)?+\z'"


def trim_whitespace(value: str) -> str:
    """Trim leading and trailing whitespace, including tabs and non-breaking spaces."""
    return f"btrim({value}, {text(WHITE_SPACE)})"


def clean_code(value: str) -> str:
    """Trim and uppercase a code such as a state abbreviation; return null if empty."""
    return f"IF({value} RLIKE {_CLEAN_CODE_PATTERN}, {value}, upper(nullif({trim_whitespace(value)}, '')))"


def to_title_case(value: str) -> str:
    """Capitalize each run of letters, as in ``Silver-Plus``.

    ``initcap`` only treats spaces as word boundaries, so temporarily insert one after every non-letter.
    """
    spaced = rf"regexp_replace({value}, r'(\P{{L}})', '$1 ')"
    return rf"regexp_replace(initcap({spaced}), r'(\P{{L}}) ', '$1')"


def clean_label(value: str) -> str:
    """Trim and title-case a label such as a metal level; return null if empty."""
    cleaned = to_title_case(f"nullif({trim_whitespace(value)}, '')")
    return f"IF({value} RLIKE {_CLEAN_LABEL_PATTERN}, {value}, {cleaned})"


def or_unknown(value: str) -> str:
    """Replace null with ``Unknown``, the label that reports use for missing values."""
    return f"coalesce({value}, 'Unknown')"


def url_host(url: str) -> str:
    """Extract the lowercase host from a URL, without the scheme, ``www.``, port or path."""
    return rf"regexp_extract(lower({trim_whitespace(url)}), r'^(?:https?://)?+(?:www\.)?+([^/?#:]*)', 1)"
