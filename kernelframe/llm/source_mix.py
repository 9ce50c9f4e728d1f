"""Mixing sources to target weights by Pareto order sampling."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kernelframe.functions.columns import uniform
from kernelframe.llm.common import Scratch, join_saved
from kernelframe.sources.tables import read_table

# Filling a source ends when this share of its target, or less, is open.
TOLERANCE = 0.002


def source_targets(sizes: DataFrame, weights=(5, 2, 1), max_repeats: float = 3.0) -> DataFrame:
    """Words each source contributes to a mix as large as all sources together.

    Sources in code-point order, null last, weigh ``weights`` in turn.  A
    target stops at ``max_repeats`` times its source's size; what it can't
    take is shared among the others by weight.  Sorted by that limit per unit
    of weight, the sources at their limit come first, so running sums find
    them at once.  Only one row per source is sorted.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.avg("size").alias("mean_size"),
                                          F.count("*").alias("n_docs"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), turn % len(weights))
    limit = F.col("source_size") * max_repeats
    ranked = totals.withColumn("weight", weight).withColumn("limit", limit).withColumn("fill", F.col("limit") / F.col("weight"))
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_fill = Window.orderBy("fill", F.col("source").asc_nulls_last())
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    from_here = by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) \
        / F.sum("weight").over(from_here)
    full = ranked.withColumn("full", F.col("fill") <= level)
    rest = F.sum("source_size").over(everything) - F.sum(F.when(F.col("full"), F.col("limit")).otherwise(0.0)).over(everything)
    open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everything)
    target = F.when(F.col("full"), F.col("limit")).otherwise(rest * F.col("weight") / open_weight)
    return full.select("source", "source_size", "mean_size", "n_docs", target.alias("target"))


def pareto_rank(draw: Column, chance: Column) -> Column:
    """Log of the random odds over the inclusion odds; the smallest are taken."""
    chance = F.greatest(F.least(chance, F.lit(1 - 1e-6)), F.lit(1e-6))
    return F.log(draw / (1 - draw)) - F.log(chance / (1 - chance))


def take_in_order(ranked: DataFrame, sources: DataFrame, scratch: Scratch) -> DataFrame:
    """Which documents fill the ``extra`` words of each source, in the order of their ranks.

    Returns (key, fits) per source; ``fits`` lists (room, after, stop): a
    document is taken if it has at most ``room`` words and ranks beyond
    ``after`` and before ``stop`` in one of them.

    A source takes documents until the next doesn't fit.  That one is passed
    over, and those behind it that fit the room left are gone through in the
    same way, until the room is small.  Each pass finds all sources' ends
    from the words per step of rank; as steps are narrower in larger sources,
    both the steps and the rows of the last one stay few.
    """
    room = scratch.save(sources.select("key", F.col("extra").alias("room"), F.lit(float("-inf")).alias("after"),
                                       (F.col("target") * TOLERANCE).alias("enough")).where("room > enough"), "room-0")
    fits = []
    while not room.isEmpty():
        n = len(fits)
        left = join_saved(ranked, room, "key").where(
            (F.col("size") > 0) & (F.col("size") <= F.col("room")) & (F.col("rank") > F.col("after")))
        running = Window.partitionBy("key").orderBy("step")
        steps = left.groupBy("key", "step").agg(F.sum("size").alias("words"), F.first("room").alias("room")).withColumn(
            "reached", F.sum("words").over(running))
        ends = scratch.save(steps.where(F.col("reached") > F.col("room")).groupBy("key").agg(
            F.min("step").alias("end"), F.min(F.col("reached") - F.col("words")).alias("before")), f"ends-{n}")
        in_order = Window.partitionBy("key").orderBy("rank").rangeBetween(Window.unboundedPreceding, 0)
        last = join_saved(left, ends, "key").where(F.col("step") == F.col("end")).withColumn(
            "reached", F.col("before") + F.sum("size").over(in_order))
        fitting = F.col("reached") <= F.col("room")
        found = last.groupBy("key").agg(
            F.min(F.when(~fitting, F.col("rank"))).alias("stop"),
            F.coalesce(F.max(F.when(fitting, F.col("reached"))), F.first("before")).alias("reached"))
        done = scratch.save(room.join(found, "key", "left"), f"fits-{n}")
        fits.append(done.select("key", F.struct("room", "after", F.coalesce("stop", F.lit(float("inf"))).alias("stop")).alias("fit")))
        room = scratch.save(done.where(F.col("stop").isNotNull()).select(
            "key", (F.col("room") - F.col("reached")).alias("room"), F.col("stop").alias("after"), "enough").where(
            "room > enough"), f"room-{n + 1}")
    empty = sources.select("key", F.lit(None).cast("struct<room:double,after:double,stop:double>").alias("fit"))
    return reduce(DataFrame.unionByName, fits, empty).groupBy("key").agg(F.collect_list("fit").alias("fits"))


def closing_documents(drawn: DataFrame, sources: DataFrame) -> DataFrame:
    """The document that closes each source: (key, last), with last its rank and size, or null.

    Where no further document fits but much is still open, as in sources of a
    few long documents, one that is too long may end nearer to the target.
    """
    left = drawn.groupBy("key").agg((F.first("extra") - F.sum(F.when(F.col("more"), F.col("size")).otherwise(0))).alias("open"),
                                    (F.first("target") * TOLERANCE).alias("enough")).where("open > enough")
    # Rows of equal rank and size are loaded repeatedly and drawn together.
    nearer = drawn.where(~F.col("more") & (F.col("size") > 0)).join(left, "key").where(F.col("size") < 2 * F.col("open")).groupBy(
        "key", "rank", "size", "open").agg(F.sum("size").alias("words")).where(F.col("words") < 2 * F.col("open"))
    last = nearer.groupBy("key").agg(F.min(F.struct(F.abs(F.col("words") - F.col("open")).alias("off"), "rank", "size")).alias("best"))
    return sources.select("key").join(last, "key", "left").select("key", F.struct("best.rank", "best.size").alias("last"))


def mix_sources(docs: DataFrame, weights=(5, 2, 1), max_repeats: int = 3, seed: int = 17,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Decide how many copies of each document a mix of the sources takes.

    Returns (doc_id, source, size, source_size, target, copies, taken) per
    row; size is the number of words, taken is copies times size.  Reruns give
    the same result, as draws depend on the seed and the id only (without an
    id, on the text).

    A source wanted ``e`` times over gets floor(e) certain copies of each
    document.  The remaining words come from one more copy of some documents:
    these are ranked by their Pareto odds and taken while they fit; one that
    doesn't may close a source if that ends nearer to the target.  Longer
    documents have lower inclusion odds, so that a sample holds more
    different documents.

    A null text has size 0; null sources form one source; repeated rows are
    drawn alike.
    """
    scratch = Scratch(docs.sparkSession, "source-mix")
    size = F.regexp_count(F.coalesce(text_col, F.lit("")), F.lit(r"[^\x20\x09-\x0D]++")).cast("long")
    identity = F.coalesce(F.col(id_col).cast("long"), F.xxhash64(text_col))
    sizes = scratch.save(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                                     size.alias("size"), uniform(seed, identity).alias("draw")), "sizes")
    # Null and the empty string are different sources, so keys mark which one they stand for.
    key = F.when(F.col("source").isNull(), F.lit("-")).otherwise(F.concat(F.lit("+"), "source")).alias("key")
    certain = F.coalesce(F.least(F.floor(F.col("target") / F.nullif("source_size", F.lit(0)) + 1e-9), F.lit(max_repeats)), F.lit(0))
    targets = scratch.save(
        source_targets(sizes, weights, float(max_repeats)).withColumn("certain", certain).select(
            key, "source_size", "mean_size", "n_docs", "target", "certain",
            F.greatest(F.col("target") - F.col("certain") * F.col("source_size"), F.lit(0.0)).alias("extra")), "targets")

    share = F.coalesce(F.col("extra") / F.nullif("source_size", F.lit(0)), F.lit(0.0))
    lean = 2 / (1 + F.col("size") / F.greatest("mean_size", F.lit(1.0)))
    ranked = join_saved(sizes.select("*", key), targets, "key").withColumn("rank", pareto_rank(F.col("draw"), share * lean))
    ranked = scratch.save(ranked.withColumn("step", F.floor(F.col("rank") * F.sqrt("n_docs"))), "ranked")
    fits = scratch.save(take_in_order(ranked.select("key", "size", "rank", "step"), targets, scratch), "fits")
    more = F.exists("fits", lambda fit: (F.col("size") <= fit["room"]) & (F.col("rank") > fit["after"])
                    & (F.col("rank") < fit["stop"]))
    drawn = join_saved(ranked, fits, "key").withColumn("more", more).drop("fits")
    last = scratch.save(closing_documents(drawn, targets), "last")
    more = F.col("more") | F.coalesce(F.struct("rank", "size") == F.col("last"), F.lit(False))
    return join_saved(drawn, last, "key").withColumn("copies", (F.col("certain") + more.cast("int")).cast("long")).select(
        "doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def source_mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, source target and words taken of every document."""
    return mix_sources(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies")
