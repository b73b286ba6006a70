"""Column expression helpers shared by the corpus operators."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str | Column) -> Column:
    """Replace null with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, no matter how often ``body`` references it.

    Defining the column in an earlier ``select`` does not guarantee this: the optimizer may inline
    it into a lambda, where it is recomputed for every element.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def nest_input_columns(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct and add ``extra_columns`` without collisions."""
    aliased_columns = (column.alias(name) for name, column in extra_columns.items())
    return df.select(F.struct("*").alias("row"), *aliased_columns)


def unnest_input_columns(df: DataFrame, results: Mapping[str, Column]) -> DataFrame:
    """Undo ``nest_input_columns`` and add ``results``, overwriting columns of the same name."""
    row = F.col("row")
    for name, column in results.items():
        row = row.withField(name, column)
    return df.select(row.alias("row")).select("row.*")


def with_fields(df: DataFrame, results: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, overwriting columns of the same name."""
    nested_df = nest_input_columns(df, results=results)
    field_names = nested_df.schema["results"].dataType.names
    return unnest_input_columns(
        nested_df, {name: F.col("results")[name] for name in field_names}
    )
