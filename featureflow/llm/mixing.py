"""Mix document sources to target weights with a low-discrepancy schedule.

Each source's documents are shuffled by a hash of their id and seen as one stream of words,
cut into blocks of equal length. The mix is a row of slots, one block each. Slot ``i`` draws
the point ``frac(i * golden ratio)``; the sources share the unit interval by the blocks they
owe, so the point names the slot's source, and the slot's rank among that source's slots
names the block. Golden-ratio points fill the interval evenly, so every stretch of the mix
holds the sources in nearly the target proportions, and a rerun gives the same mix.

A source whose target exceeds its size starts over, at most once; the last block is cut so
that each source gives its target to the word. Blocks the schedule has not reached when it
ends are put at its end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featureflow.llm.running import running_total

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MAX_REPEATS = 2
BLOCK_WORDS = 1_024
WORD = r"[^\x20\x09-\x0D]+"

#: Cells of the unit interval by which points and sources meet in an equality join.
_CELLS = 256
_GOLDEN = 0.6180339887498949


def source_targets(
    sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE
) -> DataFrame:
    """Per source its size and target in words, from rows of (source, size).

    Sources in code point order, null last, weigh ``weights``, repeating, and share
    ``share`` times all words. A target stops at MAX_REPEATS times its source's size, and
    what is cut there is shared by weight among the others. The sources are taken in the
    order in which they fill up; those before the first that doesn't are at their limit.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    filling = Window.orderBy("fill", F.col("source").asc_nulls_last())
    whole = filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    weight = F.element_at(
        F.array(*map(F.lit, weights)), (F.row_number().over(named) - 1) % len(weights) + 1
    )
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", weight.cast("double"))
        .withColumn("limit", F.col("source_size") * float(MAX_REPEATS))
        .withColumn("fill", F.col("limit") / F.col("weight"))
        .withColumn("owed", F.sum("source_size").over(whole) * share)
        .withColumn(
            "level",
            (F.col("owed") - F.sum("limit").over(filling) + F.col("limit"))
            / F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)),
        )
        .withColumn(
            "level", F.first(F.when(F.col("level") < F.col("fill"), F.col("level")), True).over(whole)
        )
        .select(
            "source",
            "source_size",
            F.least("limit", F.col("level") * F.col("weight")).alias("target"),
        )
    )


def _scheduled(spark: SparkSession, targets: DataFrame, block_words: int) -> DataFrame:
    """(source, block, slot): the slot at which each source's blocks come up."""
    owed = targets.withColumn("blocks", F.ceil(F.round("target") / block_words))
    along = Window.orderBy(F.col("source").asc_nulls_last())
    whole = along.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    parts = (
        owed.where("blocks > 0")
        .withColumn("all_blocks", F.sum("blocks").over(whole))
        .withColumn("until", F.sum("blocks").over(along) / F.col("all_blocks"))
        .withColumn("since", F.lag("until", 1, 0.0).over(along))
        .select(
            "source",
            "since",
            "until",
            F.explode(
                F.sequence(F.floor(F.col("since") * _CELLS), F.floor(F.col("until") * _CELLS))
            ).alias("cell"),
        )
    )
    n_slots = owed.agg(F.sum("blocks")).first()[0] or 0
    # Two short factors keep the product's fraction exact for far more slots than a mix has.
    high, low = F.floor(F.col("slot") / 2**20), F.col("slot") % 2**20
    point = (high * ((_GOLDEN * 2**20) % 1) + low * _GOLDEN) % 1
    slots = (
        spark.range(int(n_slots))
        .withColumnRenamed("id", "slot")
        .withColumn("point", point)
        .withColumn("cell", F.floor(F.col("point") * _CELLS))
        .join(parts, "cell")
        .where("point >= since and point < until")
        .select("source", "slot", F.lit(1).alias("one"))
    )
    return running_total(slots, "source", F.floor(F.col("slot") / 2**16), ["slot"], "one", "block").drop("one")


def mix(
    sizes: DataFrame,
    targets: DataFrame,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """The mix as pieces: slot, source, doc_id, start (its word in the document), length.

    ``sizes`` has doc_id, source and size in words; documents without words give no piece.
    Several pieces may share a slot, in the order of ``place``.
    """
    spark = sizes.sparkSession
    # The seed sets this order apart from Spark's own dealing by xxhash64 or murmur3.
    shuffled = sizes.where("size > 0").withColumn(
        "turn", F.shiftrightunsigned(F.xxhash64(F.lit("mix"), "doc_id"), 1)
    )
    placed = running_total(
        shuffled, "source", F.shiftright("turn", 53), ["turn", "doc_id"], "size", "place"
    )
    owed = targets.select(
        F.col("source").alias("_source"), "source_size", F.round("target").cast("long").alias("owed")
    )

    def first(a: Column, b: Column) -> Column:
        return F.floor(a / b).cast("long")

    block = F.lit(block_words)
    pieces = (
        placed.join(owed, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(MAX_REPEATS - 1))))
        .withColumn("place", F.col("place") + F.col("epoch") * F.col("source_size"))
        .withColumn("end", F.least(F.col("place") + F.col("size"), F.col("owed")))
        .where("place < end")
        .withColumn(
            "block",
            F.explode(F.sequence(first(F.col("place"), block), first(F.col("end") - 1, block))),
        )
        .withColumn("from", F.greatest("place", F.col("block") * block))
        .withColumn("to", F.least("end", (F.col("block") + 1) * block))
        .select(
            "source",
            "block",
            "doc_id",
            F.col("from").alias("place"),
            (F.col("from") - F.col("place")).alias("start"),
            (F.col("to") - F.col("from")).alias("length"),
        )
    )
    slots = _scheduled(spark, targets, block_words).select(
        F.col("source").alias("_source"), F.col("block").alias("_block"), "slot"
    )
    return pieces.join(
        slots,
        F.col("source").eqNullSafe(F.col("_source")) & (F.col("block") == F.col("_block")),
        "left",
    ).select(
        F.coalesce("slot", F.lit(2**62) + F.col("block")).alias("slot"),
        "source",
        "doc_id",
        "place",
        "start",
        "length",
    )


def word_counts(docs: DataFrame) -> DataFrame:
    """(doc_id, source, size), written out so that the texts are read once."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return docs.select("doc_id", "source", size.alias("size")).checkpoint()


def _by_document(taken: DataFrame, sizes: DataFrame) -> DataFrame:
    """(doc_id, taken, slots in order, size) of every document in the mix; null ids are one."""
    found = taken.groupBy(F.col("doc_id").alias("id")).agg(
        F.sum("length").alias("taken"), F.array_sort(F.collect_set("slot")).alias("slots")
    )
    size = sizes.groupBy("doc_id").agg(F.sum("size").alias("size"))
    return found.join(size, F.col("id").eqNullSafe(F.col("doc_id"))).drop("id")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, in the order of its schedule.

    A document of which the mix takes less than half a copy more counts as the copies below;
    rows that share a doc_id, or have none, are repeated alike. Columns stay as they are.
    """
    sizes = word_counts(docs)
    times = F.round(F.col("taken") / F.col("size")).cast("int")
    # The copies of a document stand at even distances among the slots that hold its words.
    places = F.transform(
        F.sequence(F.lit(0), times - 1),
        lambda i: F.get("slots", F.floor(i * F.size("slots") / times).cast("int")),
    )
    copies = (
        _by_document(mix(sizes, source_targets(sizes)), sizes)
        .where(times > 0)
        .select(F.col("doc_id").alias("id"), F.explode(places).alias("slot"))
    )
    rows = docs.select(F.struct("*").alias("row"))  # so that no column's name can clash
    return (
        rows.join(copies, F.col("row.doc_id").eqNullSafe(F.col("id")))
        .orderBy("slot", "id")
        .select("row.*")
    )


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """For every document its words, its source's size and target, the words taken, and the
    first slot of the schedule that holds any (null if none does)."""
    sizes = word_counts(spark.read.parquet(f"{tables}/documents.parquet"))
    targets = source_targets(sizes)
    taken = (
        mix(sizes, targets)
        .groupBy(F.col("doc_id").alias("id"))
        .agg(F.sum("length").alias("taken"), F.min("slot").alias("first_slot"))
    )
    return (
        sizes.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
        .join(taken, F.col("doc_id").eqNullSafe(F.col("id")), "left")
        .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "first_slot")
    )
