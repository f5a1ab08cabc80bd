"""Mix sources to target weights by Poisson replication.

A source that should fill the share ``w`` of a mixture of ``total`` bytes but
holds ``b`` bytes has to be repeated ``w * total / b`` times on average. Each
document draws its own number of copies from the Poisson distribution with that
mean, by inverting its cumulative distribution at a hash of the seed and the
document. Draws need no coordination between tasks and repeat exactly when a
lost task is computed again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.tables import stored, table


#: Up to so many sources (some 400 bytes each) the rates are broadcast; beyond
#: that, documents are joined with them by a shuffle.
BROADCAST_SOURCES = 20_000


def unit_hash(*cols: Column) -> Column:
    """Hash of ``cols``, evenly spread over [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11).cast("double") / F.lit(float(1 << 53))


def poisson_cdf(mean: Column) -> Column:
    """Cumulative probabilities of 0, 1, 2, ... as an array, up to where the
    rest is below double precision. Terms are built from their logarithms, so
    large means don't underflow."""
    top = F.ceil(mean + 12 * F.sqrt(mean) + 25).cast("int")
    start = F.struct((-mean).alias("log"), F.array(F.exp(-mean)).alias("sums"))

    def add(acc: Column, k: Column) -> Column:
        log = acc["log"] + F.log(mean / k)
        return F.struct(log.alias("log"), F.concat(
            acc["sums"], F.array(F.element_at(acc["sums"], -1) + F.exp(log))).alias("sums"))

    return F.when(mean > 0, F.aggregate(F.sequence(F.lit(1), top), start, add, lambda a: a["sums"]))


def repetition_rates(docs: DataFrame, weights: DataFrame | None = None,
                     total_factor: float = 1.0, temper: float = 0.5) -> DataFrame:
    """``source, rate`` of every source of ``docs``.

    ``weights`` has ``source, weight``; weights are normalised over the sources
    present, and a source without one gets 0. Without ``weights``, a source
    weighs its bytes to the power ``temper``. The mixture is ``total_factor``
    times as large as ``docs``. A source without any bytes has rate 0.
    """
    sizes = docs.groupBy(F.col("source").alias("source")).agg(
        F.sum(F.octet_length("text").cast("double")).alias("bytes"))
    if weights is None:
        weighed = sizes.withColumn("weight", F.pow("bytes", F.lit(temper)))
    else:
        given = weights.groupBy(F.col("source").alias("_source")).agg(F.sum("weight").alias("weight"))
        weighed = sizes.join(given, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
    share = F.col("weight") / weighed.agg(F.sum("weight")).scalar()
    rate = share * weighed.agg(F.sum("bytes")).scalar() * total_factor / F.col("bytes")
    return weighed.select("source", F.coalesce(
        F.when(F.col("bytes") > 0, rate), F.lit(0.0)).alias("rate"))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, total_factor: float = 1.0,
                temper: float = 0.5, seed: int = 0) -> DataFrame:
    """Every document of ``docs`` as often as drawn for it, in shuffled order,
    with ``copy`` (from 0) added; see ``repetition_rates`` for the rates.

    Rows with a NULL source form a source of their own. Documents without text
    have the rate of their source; repeated rows (same id, same text) draw the
    same number. A column of ``docs`` named ``copy`` is replaced.
    """
    rates = stored(repetition_rates(docs, weights, total_factor, temper).select(
        F.col("source").alias("_source"), poisson_cdf(F.col("rate")).alias("_cdf")), "rates")
    if rates.count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    draw = unit_hash(F.lit(seed), F.col("doc_id"), F.col("text"))
    copies = F.size(F.filter("_cdf", lambda p: p <= F.col("draw")))
    order = F.xxhash64(F.lit(seed), F.lit("order"), F.col("row.doc_id"), F.col("row.text"), F.col("copy"))
    return (docs.select(F.struct(*[c for c in docs.columns if c != "copy"]).alias("row"), draw.alias("draw"))
            .join(rates, F.col("row.source").eqNullSafe(F.col("_source")))
            .withColumn("copies", copies).where("copies > 0")
            .select("row", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy"))
            .withColumn("order", order)
            .repartition("order").sortWithinPartitions("order").select("row.*", "copy"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents replicated so that each source weighs the square root of
    its size, in a mixture as large as the corpus."""
    return mix_sources(table(spark, data_dir, "documents"))
