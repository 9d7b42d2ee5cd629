"""Mixing the sources of a corpus to target weights.

Every row gets a random key from a hash of its id. Rows are ranged by that key
within their source: the key space is cut into equal slices, which hold equal
shares because the keys are uniform, so a source with a third of all rows
spreads over as many tasks as any. Prefix sums of word counts over the slices
find the slice where a source's budget ends, and a running sum inside that one
slice finds the exact row. Only these small tables are shuffled; the documents
themselves are read once more and compared with their source's cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carebeam.operators.store import materialize
from carebeam.sources.tables import read_table

WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
SEED = 17

# Key slices per source. More slices make the final running sums shorter.
SLICES = 4096

WORDS = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS
) -> DataFrame:
    """Target words per source, from one row per source with its ``source_size``.

    Sources in code-point order, null last, take the weights in turn. The
    targets add up to all words. No target exceeds ``max_repeats`` times its
    source; what such a source cannot take is shared again by weight. That
    share is one common level: sources sorted by the level at which they fill
    up are capped as long as the level of the rest lies above theirs.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]),
        (F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1).cast("int"),
    )
    cap = F.col("source_size").cast("double") * max_repeats
    filled = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    after = filled.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    ranked = (
        sizes.withColumn("weight", weight)
        .withColumn("cap", cap)
        .withColumn("fills_at", F.col("cap") / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(everything))
        .withColumn("capped_before", F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
        .withColumn("level", (F.col("total") - F.col("capped_before")) / F.sum("weight").over(after))
        .withColumn("place", F.row_number().over(filled))
    )
    # The first source that does not fill up has the level of all that follow.
    level = F.min(F.when(F.col("level") <= F.col("fills_at"), F.struct("place", "level"))).over(everything)
    return ranked.withColumn("shared_level", level["level"]).select(
        "source",
        "source_size",
        F.coalesce(F.least("cap", F.col("weight") * F.col("shared_level")), "cap").alias("target"),
    )


def _keyed(docs: DataFrame, seed: int) -> DataFrame:
    """``docs`` with its word count, hash-random key and key slice."""
    key = F.xxhash64(F.lit(seed), F.col("doc_id"))
    return docs.withColumns({"size": word_count(F.col("text")), "mix_key": key}).withColumn(
        "mix_slice", F.pmod(F.shiftrightunsigned("mix_key", 40), F.lit(SLICES))
    )


def source_cuts(
    docs: DataFrame,
    weights: tuple[int, ...] = WEIGHTS,
    max_repeats: int = MAX_REPEATS,
    seed: int = SEED,
) -> DataFrame:
    """One row per source: its target and the point where its budget ends.

    ``repeats`` whole passes over the source are taken, then rows up to
    (``cut_slice``, ``cut_key``), and ``cut_words`` words of the rows there.
    """
    keyed = _keyed(docs.select("doc_id", "source", "text"), seed).select(
        "source", "size", "mix_key", "mix_slice"
    )
    slices = materialize(
        keyed.groupBy("source", "mix_slice").agg(F.sum("size").alias("slice_size")), "mix-slices"
    )
    sizes = slices.groupBy("source").agg(F.sum("slice_size").alias("source_size"))
    budget = F.round("target").cast("long")
    targets = (
        source_targets(sizes, weights, max_repeats)
        .withColumn("repeats", F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0))
        .withColumn("rest", budget - F.col("repeats") * F.col("source_size"))
    )
    running = Window.partitionBy("source").orderBy("mix_slice")
    ends = (
        slices.withColumn("before", F.sum("slice_size").over(running) - F.col("slice_size"))
        .withColumnRenamed("source", "s")
        .join(targets, F.col("s").eqNullSafe(F.col("source")))
        .where((F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("slice_size")))
        .select("source", "mix_slice", (F.col("rest") - F.col("before")).alias("left"))
    )
    # Rows of the slice in which each source's budget ends, by key.
    inside = Window.partitionBy("source", "mix_slice").orderBy("mix_key")
    last = (
        keyed.withColumnRenamed("source", "s")
        .join(
            ends.withColumnRenamed("mix_slice", "cut_slice"),
            F.col("s").eqNullSafe(F.col("source")) & (F.col("mix_slice") == F.col("cut_slice")),
        )
        .groupBy("source", "mix_slice", "mix_key", "left")
        .agg(F.sum("size").alias("key_size"), F.count("*").alias("key_rows"))
        .withColumn("before", F.sum("key_size").over(inside) - F.col("key_size"))
        .where((F.col("before") <= F.col("left")) & (F.col("left") < F.col("before") + F.col("key_size")))
        .select(
            F.col("source").alias("cut_source"),
            F.col("mix_slice").alias("cut_slice"),
            F.col("mix_key").alias("cut_key"),
            F.floor((F.col("left") - F.col("before")) / F.col("key_rows")).alias("cut_words"),
        )
    )
    cuts = targets.join(last, F.col("source").eqNullSafe(F.col("cut_source")), "left").drop("cut_source", "rest")
    return materialize(cuts, "mix-cuts")


def mix_sources(
    docs: DataFrame,
    weights: tuple[int, ...] = WEIGHTS,
    max_repeats: int = MAX_REPEATS,
    seed: int = SEED,
) -> DataFrame:
    """``docs`` with the words the mix takes of each row, repeats counted.

    Adds ``size`` (words of the text), ``source_size``, ``target`` and
    ``taken``; columns of these names in ``docs`` are replaced. The row where a
    budget ends is taken in part, so each source meets its target to the word.
    Null and empty texts have no words and none are taken. A null source is a
    source of its own. Rows repeated with the same id share one key; at a cut
    they share what is left equally. Reruns agree, whatever the partitions.
    """
    added = ["size", "source_size", "target", "taken"]
    docs = docs.drop(*added)
    cuts = source_cuts(docs, weights, max_repeats, seed).withColumnRenamed("source", "cut_source")
    place = F.struct("mix_slice", "mix_key")
    cut = F.struct("cut_slice", "cut_key")
    rest = (
        F.when(F.col("cut_key").isNull() | (place > cut), F.lit(0))
        .when(place < cut, F.col("size"))
        .otherwise(F.least("size", "cut_words"))
    )
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "source", "text")
    return (
        _keyed(rows, seed)
        .drop("text")
        .join(cuts, F.col("source").eqNullSafe(F.col("cut_source")))
        .withColumn("taken", (F.col("repeats") * F.col("size") + rest).cast("long"))
        .select("row.*", *added)
    )


def mixed_copies(mixed: DataFrame) -> DataFrame:
    """The rows of a mix written out: one per copy, numbered by ``copy`` from 1.

    A last copy taken in part keeps its first words, joined by one space.
    """
    whole = F.floor(F.col("taken") / F.col("size"))
    part = F.col("taken") - whole * F.col("size")
    copies = F.when(F.col("taken") > 0, F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")))).otherwise(
        F.array().cast("array<bigint>")
    )
    head = F.concat_ws(" ", F.slice(F.regexp_extract_all("text", F.lit(WORDS), F.lit(0)), F.lit(1), part.cast("int")))
    return (
        mixed.drop("copy")
        .withColumn("copy", F.explode(copies))
        .withColumn("text", F.when(F.col("copy") > whole, head).otherwise(F.col("text")))
        .withColumn("taken", F.when(F.col("copy") > whole, part).otherwise(F.col("size")))
    )


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What a training mix with source weights 1, 2, 3 takes of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")
