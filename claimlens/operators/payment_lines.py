"""Parse raw lines from multiple payment CSV files, each of which has its own header."""

from pyspark.sql import DataFrame

from claimlens.fields import PAYMENT_FEEDS
from claimlens.functions.cells import decimal_number
from claimlens.functions.sql import case_when, with_columns, text, string_literals
from claimlens.functions.strings import BYTE_ORDER_MARK
from claimlens.operators.skew import (
    SALTS,
    aggregate_salted,
    join_group_aggregates,
    with_salt,
)

# Matches a comma and the following field. Possessive quantifiers keep matching linear on long or badly quoted lines.
_CSV_FIELD_PATTERN = r',((?:"(?:[^"]++|"")*+")?+[^,]*+)'


def parse_payment_lines(lines: DataFrame) -> DataFrame:
    """Parse raw CSV lines using each file's header, and assign a ``status`` to every non-empty data line.

    The status is ``bad_header`` if the header is missing or lacks a required column, ``malformed`` if the field count
    differs from the header's, ``unusable`` if a required value is missing or fails numeric parsing, and otherwise ``ok``.
    """
    lines = with_salt(lines, "line_num div 1024")
    file_headers = aggregate_salted(
        lines,
        ["file_id"],
        kind="max(setting)",
        header="max(IF(line_num = 1, line_text, NULL))",
    )
    required_columns = case_when(
        "kind",
        {
            name: f"array({string_literals(feed.needed_columns)})"
            for name, feed in PAYMENT_FEEDS.items()
        },
    )
    header = f"trim(LEADING {text(BYTE_ORDER_MARK)} FROM header)"
    layouts = with_columns(
        file_headers,
        names=f"transform({_fields(header)}, name -> lower({_unquote_expr('name')}))",
        width="size(names)",
        places=f"transform({required_columns}, name -> int(array_position(names, name)) - 1)",
    ).select("file_id", "width", "places", SALTS)

    volume, dollars, code = (
        _unquote_expr(f"get(fields, get(places, {index}))") for index in range(3)
    )
    parsed = with_columns(
        join_group_aggregates(
            lines.filter("line_num > 1 AND line_text <> ''"), layouts, ["file_id"]
        ),
        fields=_fields("line_text"),
        volume=decimal_number(volume),
        dollars=decimal_number(dollars),
        status=f"""CASE
            WHEN (array_min(places) >= 0) IS NOT TRUE THEN 'bad_header'
            WHEN size(fields) <> width THEN 'malformed'
            WHEN volume IS NULL OR dollars IS NULL OR {code} = '' THEN 'unusable'
            ELSE 'ok' END""",
    )
    return parsed.selectExpr(
        "file_id",
        "line_num",
        "setting",
        "status",
        "IF(status = 'ok', volume, NULL) AS volume",
        "IF(status = 'ok', dollars, NULL) AS dollars",
        "IF(status = 'ok', NULL, line_text) AS line_text",
    )


def _fields(line: str) -> str:
    return f"regexp_extract_all(concat(',', {line}), {text(_CSV_FIELD_PATTERN)}, 1)"


def _unquote_expr(field: str) -> str:
    inner = f"substring({field}, 2, length({field}) - 2)"
    return f"""IF(startswith({field}, '"') AND endswith({field}, '"'), replace({inner}, '""', '"'), {field})"""
