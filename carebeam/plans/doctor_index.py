"""One master doctor for all entries of a doctor that are spelt differently or lack a specialty.

The doctor master holds one entry per exact (name, specialty), so a padded or
upper-case name splits a doctor's figures. Entries with the same folded name
and specialty are one doctor here. An entry without a specialty belongs to the
only specialty its folded name has; if there are several or none, entries
without one form a doctor of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carebeam.functions.names import folded
from carebeam.operators.store import materialize, write_layer
from carebeam.plans.gold import DOCTOR_KEY, gold_from_feed
from carebeam.plans.masters import doctor_master_upsert
from carebeam.session import lake_dir


def folded_title(text: Column) -> Column:
    """Folded text that also disregards full stops, so that ``Dr.`` equals ``DR``."""
    return folded(F.replace(text, F.lit("."), F.lit("")))


def index_doctors(master: DataFrame) -> DataFrame:
    """``master`` with ``master_doctor_id``, the smallest id among the entries of the same doctor.

    Entries without a name stay alone.
    """
    entries = master.withColumns({"__name": folded_title(F.col("doctor_name")), "__field": folded_title(F.col("specialty"))})
    namesakes = Window.partitionBy("__name")
    least, most = F.min("__field").over(namesakes), F.max("__field").over(namesakes)
    placed = entries.withColumn("__field", F.coalesce("__field", F.when(least == most, least)))
    first = F.min("doctor_id").over(Window.partitionBy("__name", "__field"))
    master_id = F.when(F.col("__name").isNull(), F.col("doctor_id")).otherwise(first)
    return placed.withColumn("master_doctor_id", master_id).drop("__name", "__field")


def entry_of_pair(index: DataFrame) -> DataFrame:
    """The entry with the smallest id of each exact (name, specialty)."""
    return index.groupBy(*DOCTOR_KEY).agg(F.min(F.struct("doctor_id", "master_doctor_id")).alias("entry")).select(*DOCTOR_KEY, "entry.*")


def rekeyed_visits(facts: DataFrame, doctors: DataFrame, index: DataFrame) -> DataFrame:
    """``facts`` with the master doctor's id in place of the id in ``doctors``.

    Facts are joined once, with one row per entry of ``doctors``.
    """
    d, e = doctors.alias("d"), entry_of_pair(index).alias("e")
    same = F.col("d.doctor_name").eqNullSafe(F.col("e.doctor_name")) & F.col("d.specialty").eqNullSafe(F.col("e.specialty"))
    ids = materialize(d.join(e, same).select("d.doctor_id", "e.master_doctor_id"), "doctor-ids")
    return facts.join(ids, "doctor_id").withColumn("doctor_id", F.col("master_doctor_id")).select(*facts.columns)


def visits_by_entry(index: DataFrame, silver: DataFrame) -> DataFrame:
    """``index`` with the number of ``silver`` rows of each entry.

    Rows count for the entry with exactly their name and specialty, and if
    several have both, for the one with the smallest id.
    """
    counts = silver.groupBy(*DOCTOR_KEY).agg(F.count(F.lit(1)).alias("visits")).alias("c")
    e = entry_of_pair(index).alias("e")
    same = F.col("c.doctor_name").eqNullSafe(F.col("e.doctor_name")) & F.col("c.specialty").eqNullSafe(F.col("e.specialty"))
    counted = e.join(counts, same).select("e.doctor_id", "c.visits")
    return index.join(counted, "doctor_id", "left").select(
        "doctor_id", "master_doctor_id", *DOCTOR_KEY, F.coalesce("visits", F.lit(0)).cast("long").alias("visits")
    )


def master_doctor_index(spark: SparkSession, folder: str) -> DataFrame:
    """Every entry of the merged doctor master with its master doctor and number of visits.

    The appointments are stored under their master doctors as layer
    ``masters/doctor_appointments``.
    """
    gold = gold_from_feed(spark, folder)
    index = materialize(index_doctors(doctor_master_upsert(spark, folder)), "doctor-index")
    write_layer(rekeyed_visits(gold.facts, gold.doctors, index), f"{lake_dir(spark)}/masters/doctor_appointments")
    return visits_by_entry(index, gold.silver)
