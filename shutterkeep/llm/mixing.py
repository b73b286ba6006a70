"""Mixing sources to target weights by Poisson replication, with built-in functions only.

A source's rate is its target volume over its actual one. Each document is repeated a Poisson number
of times with that mean, so one rule both thins and repeats, and no source is ever ranked or
gathered in a task. All chance comes from hashes: a retried task makes the same copies.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shutterkeep.llm.columns import nest_input_columns, unnest_input_columns
from shutterkeep.operators.skew import lookup_join
from shutterkeep.scratch import materialize

TEMPERATURE = 2.0


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    temperature: float = TEMPERATURE,
    epochs: float = 1.0,
    size: Column | str | None = None,
    source: str = "source",
    key: str = "doc_id",
    text: str = "text",
    seed: int = 0,
) -> DataFrame:
    """Repeat or leave out documents so that each source's expected share is its weight.

    ``weights`` are normalised over the sources that have any volume, and a source that they omit
    is left out. Without them, a source weighs its volume to the power 1 / ``temperature``. Volume
    is the sum of ``size``, or else the number of rows; the mix has ``epochs`` times the input's.

    Returns one row per copy in a global random order, with the source's ``rate``, ``copy_no`` from
    1, and the ``shuffle_key`` that the rows are sorted by. Neither depends on partitioning.

    The null source is a source like any other. A null or negative size adds no volume, but its row
    is drawn like the rest; a source without any volume is left out. A row is drawn by its source,
    its ``key`` and, if there is that column, its ``text``, so a null or frequent key neither ties
    documents together nor crowds a task. Rows equal in all three draw the same number and lie side
    by side. An empty table stays empty, texts of any length pass unchanged, and input columns named
    like a result are replaced.
    """
    if (
        epochs <= 0
        or temperature <= 0
        or any(weight < 0 for weight in (weights or {}).values())
    ):
        raise ValueError(
            "epochs and temperature must be positive, and no weight negative"
        )
    identity = [source, key, text] if text in docs.columns else [source, key]
    rows = nest_input_columns(
        docs,
        # Arrays that hold null are equal in a join, although nulls are not.
        source=F.array(F.col(source).cast("string")),
        size=F.lit(1.0) if size is None else F.greatest(size, F.lit(0)).cast("double"),
        draw=F.xxhash64(F.lit(seed), *identity),
    )
    rates = _repetition_rates(rows, weights, temperature, epochs)
    rated = lookup_join(rows.drop("size"), rates, ["source"], "inner")
    uniform = (F.shiftrightunsigned("draw", 12) + 0.5) / 2.0**52
    each_copy = F.array_repeat(F.lit(True), poisson_quantile(uniform, F.col("rate")))
    copies = rated.select(
        "row", "rate", "draw", F.posexplode(each_copy).alias("copy", "drawn")
    )
    results = {
        "rate": F.col("rate"),
        "copy_no": F.col("copy") + 1,
        "shuffle_key": F.xxhash64("draw", "copy"),
    }
    return unnest_input_columns(copies, results).orderBy("shuffle_key")


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """The least count whose cumulative Poisson probability reaches ``probability``.

    Masses are kept as logarithms, because exp(-mean) is zero in floating point from a mean of 746.
    The mass beyond the last count tried is smaller than a double can tell from nothing.
    """
    counts = F.sequence(F.lit(1), F.ceil(mean + 10 * F.sqrt(mean) + 15).cast("int"))

    def state(count: Column, log_mass: Column, below: Column) -> Column:
        total = below + F.exp(log_mass)
        return F.struct(
            count.alias("count"), log_mass.alias("log_mass"), total.alias("total")
        )

    def advance(reached: Column, count: Column) -> Column:
        further = state(
            count, reached["log_mass"] + F.log(mean / count), reached["total"]
        )
        return F.when(reached["total"] < probability, further).otherwise(reached)

    return F.aggregate(counts, state(F.lit(0), -mean, F.lit(0.0)), advance)["count"]


def _repetition_rates(
    rows: DataFrame,
    weights: Mapping[str | None, float] | None,
    temperature: float,
    epochs: float,
) -> DataFrame:
    volumes = rows.groupBy("source").agg(F.sum("size").alias("volume"))
    weight = (
        F.pow("volume", 1 / temperature)
        if weights is None
        else _lookup_source_weight(weights)
    )
    sources = materialize(
        volumes.filter(F.col("volume") > 0).withColumn("weight", weight)
    )
    all_volume, all_weight = sources.agg(F.sum("volume"), F.sum("weight")).first()
    target = F.try_divide("weight", F.lit(all_weight)) * epochs * (all_volume or 0.0)
    wanted = sources.filter(F.col("weight") > 0)
    return wanted.select("source", (target / F.col("volume")).alias("rate"))


def _lookup_source_weight(weights: Mapping[str | None, float]) -> Column:
    names = F.array(*(F.array(F.lit(name)) for name in weights)).cast(
        "array<array<string>>"
    )
    values = F.array(*map(F.lit, weights.values())).cast("array<double>")
    return F.try_element_at(F.map_from_arrays(names, values), F.col("source"))
