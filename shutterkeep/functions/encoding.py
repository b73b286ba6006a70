"""Escaping and encoding for HTML, CSV, URLs and HTTP headers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shutterkeep.functions.columns import ColumnLike, as_column
from shutterkeep.functions.text import replace_each


def escape_html(text: ColumnLike) -> Column:
    """Escape text for use in an HTML element or a double-quoted attribute."""
    return replace_each(text, {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;"})


def csv_record(*fields: ColumnLike) -> Column:
    """Format a CSV record, quoting non-empty values so readers preserve surrounding spaces."""
    return F.concat_ws(",", *(_csv_cell(as_column(field)) for field in fields))


def _csv_cell(text: Column) -> Column:
    quoted = F.concat(F.lit('"'), replace_each(text, {'"': '""'}), F.lit('"'))
    return F.when(text != "", quoted).otherwise("")


def percent_encode(text: ColumnLike) -> Column:
    """Encode every UTF-8 byte except letters, digits and ``-._~`` as ``%XX`` (RFC 3986)."""
    return replace_each(F.url_encode(text), {"+": "%20", "*": "%2A", "%7E": "~"})


def percent_decode(text: ColumnLike, plus_is_space: bool = False) -> Column:
    """Decode percent-encoding. Text with a stray ``%`` is assumed unencoded and left unchanged."""
    text = as_column(text)
    form_encoded = text if plus_is_space else replace_each(text, {"+": "%2B"})
    return F.when(text.rlike("%(?![0-9A-Fa-f]{2})"), text).otherwise(
        F.try_url_decode(form_encoded)
    )


def header_value(text: ColumnLike) -> Column:
    """Encode a metadata value for use in an archive request header.

    Spreadsheets export in-cell line breaks as vertical tabs. Headers cannot contain control
    characters, so values that have any are percent-encoded and wrapped in ``uri(...)``.
    """
    text = replace_each(text, {"\v": "\n"})
    hex_bytes = F.regexp_extract_all(F.lower(F.hex(text)), F.lit(".."), 0)
    encoded = F.array_join(F.transform(hex_bytes, _encode_header_byte), "")
    wrapped = F.concat(F.lit("uri("), encoded, F.lit(")"))
    return F.when(text.rlike(r"[\x00-\x1f]"), wrapped).otherwise(text)


def _encode_header_byte(hex_byte: Column) -> Column:
    character = F.decode(F.unhex(hex_byte), "ISO-8859-1")
    return F.when(character.rlike(r"\w"), character).otherwise(
        F.concat(F.lit("%"), hex_byte)
    )
