"""Parse the download clients' error logs.

Event format: ``Tue Feb 16 10:00:00 PST 2016 - HOST: EXIT DUE TO ERROR: CODE - STAGE``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shutterkeep.functions.columns import evaluate_once

MONTHS = [
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
]
# Time zone abbreviations that clients log. Each is a fixed UTC offset, regardless of DST.
ZONE_OFFSETS = {"PST": "-08:00", "PDT": "-07:00", "UTC": "+00:00"}

_EVENT_PATTERN = (
    rf"(?s)\A[A-Za-z]{{3}} (?<month>{'|'.join(MONTHS)}) (?: (?=\d ))?(?<day>\d\d?) "
    rf"(?<hour>\d\d):(?<minute>\d\d):(?<second>[0-5]\d) (?<zone>{'|'.join(ZONE_OFFSETS)}) "
    r"(?<year>(?!0000)\d{4}) - (?<host>[^ :]+): EXIT DUE TO ERROR: (?<code>\d*) - (?<stage>.+)\z"
)
_TIME_GROUPS = ("year", "month", "day", "hour", "minute", "second")
# Only the last group can contain spaces, so one regexp_replace and one split extract all groups.
_EVENT_GROUPS = (*_TIME_GROUPS, "zone", "host", "code", "stage")


def parse_error_log(lines: DataFrame) -> DataFrame:
    """Add ``host``, ``code``, ``stage`` and ``failed_at``, which is null for non-event lines."""
    rewritten = F.regexp_replace(
        "line", _EVENT_PATTERN, " ".join(f"${{{name}}}" for name in _EVENT_GROUPS)
    )
    parts = F.when(
        F.col("line").rlike(_EVENT_PATTERN), F.split(rewritten, " ", len(_EVENT_GROUPS))
    )
    groups = {name: F.get("_parts", index) for index, name in enumerate(_EVENT_GROUPS)}
    groups["month"] = F.array_position(F.lit(MONTHS), groups["month"])
    offsets = F.map_from_arrays(
        F.lit(list(ZONE_OFFSETS)), F.lit(list(ZONE_OFFSETS.values()))
    )
    failed_at = F.try_make_timestamp(
        *(groups[name].cast("int") for name in _TIME_GROUPS), offsets[groups["zone"]]
    )
    detail_columns = {name: groups[name] for name in ("host", "code", "stage")}
    return (
        lines.withColumn("_parts", evaluate_once(parts))
        .withColumns({**detail_columns, "failed_at": failed_at})
        .drop("_parts")
    )


def parse_error_events(lines: DataFrame) -> DataFrame:
    """Return the error events, dropping truncated lines, unknown time zones and invalid dates."""
    events = parse_error_log(lines).filter(F.col("failed_at").isNotNull())
    return events.select("host", "code", "stage", "failed_at")
