"""UTC formatting that does not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shutterkeep.functions.columns import ColumnLike, floor_divide

SECONDS_PER_DAY = 86_400


def utc_text(instant: ColumnLike) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", F.unix_seconds(instant), epoch).cast("string")


def utc_day(instant: ColumnLike) -> Column:
    """Convert a timestamp to its UTC date."""
    epoch_days = floor_divide(F.unix_seconds(instant), SECONDS_PER_DAY)
    return F.date_from_unix_date(epoch_days.cast("int"))
