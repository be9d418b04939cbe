"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target in words.  Whole copies of all its documents are
certain; the rest of the target is an unequal-probability sample: documents are
ranked by random odds divided by their inclusion odds, and the first ones are
taken until the words are reached.

The cut through a source's ranking comes from sums over rank cells, so no task
ever holds or orders a source's documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeloom.llm.text import WORD
from changeloom.session import read_table, run_folder

CELLS = 1024
WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_COPIES = 2


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: int) -> DataFrame:
    """A row a source: its words and target.

    Sources take the weights in turn, in code point order (null last), and
    share ``share`` times all words by weight.  No target exceeds ``most``
    times its source's words; what is cut off goes to the others by weight.
    """
    spark, folder = sizes.sparkSession, run_folder(sizes.sparkSession, "source-sizes")
    totals = sizes.groupBy("key").agg(F.sum("size").alias("source_size")).orderBy("key")
    totals.withColumn("place", F.monotonically_increasing_id()).write.parquet(folder)
    totals = spark.read.parquet(folder).withColumn("part", F.shiftright("place", 33))
    # One row for each task of the sort: how many sources come before its own.
    parts = totals.groupBy("part").count()
    before = F.coalesce(F.sum("count").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rank = F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1)
    turn = (rank % len(weights) + 1).cast("int")
    folder = run_folder(spark, "source-weights")
    ranked = totals.join(parts.select("part", before.alias("before")), "part")
    ranked.select("key", "source_size", F.element_at(F.array(*map(F.lit, weights)), turn).alias("weight")).write.parquet(folder)
    ranked = spark.read.parquet(folder)
    cap, level, at_cap = F.col("source_size") * most, 0.0, -1
    while True:
        full = F.col("weight") * level >= cap
        words, capped, free, count = ranked.agg(
            F.sum("source_size"), F.sum(F.when(full, cap).otherwise(0)), F.sum(F.when(full, 0).otherwise(F.col("weight"))), F.count_if(full)
        ).first()
        if count == at_cap or not free:
            break
        level, at_cap = (words * share - capped) / free, count
    return ranked.select("key", "source_size", F.least(F.col("weight") * F.lit(float(level)), cap.cast("double")).alias("target"))


def _cut(cells: DataFrame, cell: str, wanted: Column) -> DataFrame:
    """For each source the cell in which its ranked words reach ``wanted``, and the words still wanted there."""
    upto = F.sum("words").over(Window.partitionBy("key").orderBy(cell))
    summed = cells.withColumn("upto", upto).filter(F.col("upto") > wanted)
    return summed.groupBy("key").agg(F.min(F.struct(F.col(cell), (wanted - F.col("upto") + F.col("words")).alias("left"), "words")).alias("at"))


def mixed_sources(
    docs: DataFrame,
    size: Column,
    source: Column,
    id_col: str = "doc_id",
    odds: Column | None = None,
    weights: tuple[int, ...] = WEIGHTS,
    share: float = SHARE,
    most: int = MOST_COPIES,
    seed: int = 0,
) -> DataFrame:
    """How many copies of each document the mix takes: ``id_col``, ``size``, ``source_size``, ``target``, ``copies``.

    ``odds`` are a document's relative odds of inclusion beyond its certain
    copies, about 1 on average (default: all alike).  Ranks are drawn from the
    id and ``seed``, so reruns agree.  Null sizes count as 0.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "document-ranks")
    drawn = (F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.lit(seed)), 11) + 0.5) / float(1 << 53)
    ranking = drawn / (1 - drawn) / F.greatest(odds if odds is not None else F.lit(1.0), F.lit(1e-3))
    docs.select(
        id_col,
        F.coalesce(size, F.lit(0)).cast("long").alias("size"),
        F.coalesce(F.concat(F.lit("0"), source.cast("string")), F.lit("1")).alias("key"),
        (ranking / (1 + ranking) * CELLS).alias("rank"),
    ).write.parquet(folder)
    sizes = spark.read.parquet(folder)
    targets = source_targets(sizes, weights, share, most)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("whole", whole.cast("int")).withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))

    placed = sizes.withColumn("cell", F.least(F.floor("rank"), F.lit(CELLS - 1)).cast("int"))
    placed = placed.withColumn("inner", F.floor((F.col("rank") - F.col("cell")) * CELLS).cast("int"))
    cells = placed.groupBy("key", "cell").agg(F.sum("size").alias("words")).join(targets, "key")
    outer = _cut(cells, "cell", F.col("rest")).select("key", F.col("at.cell").alias("cut"), F.col("at.left").alias("left"))
    inner = placed.join(outer, "key").filter("cell = cut").groupBy("key", "inner", "left").agg(F.sum("size").alias("words"))
    # A cell of the second cut is taken if at least half of it still fits.
    fine = _cut(inner, "inner", F.col("left")).select("key", (F.col("at.inner") + F.when(F.col("at.left") * 2 >= F.col("at.words"), 1).otherwise(0)).alias("fine"))
    cuts = targets.join(outer.select("key", "cut"), "key", "left").join(fine, "key", "left")
    first = (F.col("cell") < F.col("cut")) | (F.col("cell") == F.col("cut")) & (F.col("inner") < F.col("fine"))
    copies = F.col("whole") + F.coalesce(first, F.lit(False)).cast("int")
    return placed.join(cuts, "key").select(id_col, "size", "source_size", "target", F.least(copies, F.lit(most)).alias("copies"))


def word_count(text: Column) -> Column:
    """Words of a text: runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD + "+")), F.lit(0))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The standard mix of a corpus: longer documents are a little likelier to be repeated."""
    counted = docs.select("doc_id", "source", word_count(F.col("text")).alias("words"))
    return mixed_sources(counted, F.col("words"), F.col("source"), odds=F.log1p(F.col("words")) / 6)


def run_source_mix(spark: SparkSession, base: str) -> DataFrame:
    """The words that the mix takes from each document of the whole table."""
    mix = mixed_documents(read_table(spark, base, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")
