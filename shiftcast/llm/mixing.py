"""Mix sources to target weights by exact word budgets, with DataFrame functions alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftcast.llm.running import with_sum_before
from shiftcast.session import materialize

WEIGHTS = (5, 2, 1)
MIX_PCT = 150
MAX_REPEATS = 2
_SPACE = r"[\x20\x09-\x0D]"
_WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, mix_pct: int = MIX_PCT,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Share the mix out among sources (``source``, ``source_size``), one row each.

    Sources in code point order, null last, weigh ``weights``, repeating. Together they get ``mix_pct`` percent of
    all sizes. None gets over ``max_repeats`` times its size; what it can't take goes to the others by weight. Adds
    ``sid`` (position of the source) and ``target``.
    """
    everything = Window.partitionBy(F.lit(0))
    ranked = (sources
              .withColumn("sid", F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1)
              .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("sid") % len(weights) + 1).cast("int")))
              .withColumn("most", F.col("source_size") * max_repeats)
              .withColumn("budget", F.sum("source_size").over(everything) * mix_pct / 100))
    # Raise a common level for target / weight: a source is full if the budget still reaches at the level that fills it.
    fill = everything.orderBy(F.col("most") / F.col("weight"), "sid")
    before, onward = fill.rowsBetween(Window.unboundedPreceding, -1), fill.rowsBetween(0, Window.unboundedFollowing)
    full = (F.coalesce(F.sum("most").over(before), F.lit(0))
            + F.col("most") / F.col("weight") * F.sum("weight").over(onward) <= F.col("budget"))
    marked = ranked.withColumn("full", full)
    left = F.col("budget") - F.sum(F.when(F.col("full"), F.col("most")).otherwise(0)).over(everything)
    open_weight = F.sum(F.when(F.col("full"), 0).otherwise(F.col("weight"))).over(everything)
    return marked.select("source", "source_size", "sid", F.when(F.col("full"), F.col("most").cast("double"))
                         .otherwise(left * F.col("weight") / open_weight).alias("target"))


def plan_mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, mix_pct: int = MIX_PCT,
             max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Decide how many words of each document the mix takes.

    Documents of a source get random places by a hash of their id. Whole epochs of the source come first, then
    documents in that order until the budget is used up; the last one is taken in part. ``docs`` has ``doc_id``,
    ``text`` and ``source``. Returns ``doc_id``, ``size`` (words; 0 for null and empty texts), ``source_size``,
    ``target`` and ``taken``, one row per input row. The same rows always give the same mix.
    """
    sized = materialize(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), "source",
        F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit("mix"), F.col("doc_id").cast("long")).alias("place")), "mix-sizes")
    found = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    rows = found.agg(F.sum("rows")).first()[0] or 0
    targets = source_targets(found.drop("rows"), weights, mix_pct, max_repeats)
    placed = sized.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
    placed = with_sum_before(placed.drop("source", "of"), "sid", "place", "doc_id", F.col("size"), rows, "before")
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - epochs * F.col("source_size") - F.col("before")
    return placed.select("doc_id", "size", "source_size", "target",
                         (epochs * F.col("size") + F.greatest(F.lit(0), F.least("size", rest))).cast("long").alias("taken"))


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """The documents that the mix takes, as often as it takes them, with the columns of ``docs``.

    A copy taken in part keeps its first words, joined by single spaces.
    """
    part = F.col("_taken") - F.col("_size") * F.col("_copy")
    words = F.filter(F.split("text", _SPACE + "+"), lambda w: w != "")
    cut = F.array_join(F.slice(words, 1, part.cast("int")), " ")
    plan = plan.where("taken > 0").select(F.col("doc_id").alias("_id"), F.col("size").alias("_size"),
                                          F.col("taken").alias("_taken"))
    copies = docs.join(plan, F.col("doc_id") == F.col("_id")).withColumn(
        "_copy", F.explode(F.sequence(F.lit(0), F.ceil(F.col("_taken") / F.col("_size")) - 1)))
    return copies.withColumn("text", F.when(part < F.col("_size"), cut).otherwise(F.col("text"))).select(docs.columns)
