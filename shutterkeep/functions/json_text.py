"""Strict JSON parsing for responses that may be truncated or not JSON at all."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shutterkeep.functions.columns import ColumnLike

_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}


def parse_json_strictly(text: ColumnLike, schema: str) -> Column:
    """Parse JSON, returning null unless the entire text is a single value matching ``schema``.

    ``from_json`` alone returns partial results for malformed input and ignores anything after the
    first value. Parsing the text as the first element of a two-element array detects both cases.
    """
    wrapped = F.concat(F.lit('{"values":['), text, F.lit(",null]}"))
    parsed = F.from_json(wrapped, f"values array<{schema}>, broken string", _OPTIONS)
    return F.transform(F.array(parsed), _extract_single_value)[0]


def _extract_single_value(parsed: Column) -> Column:
    is_valid = parsed["broken"].isNull() & (F.size(parsed["values"]) == 2)
    return F.when(is_valid, F.get(parsed["values"], 0))
