"""The full batch run: bronze, silver, rejected, gold and warehouse in one job.

Each layer is written, then read back from storage by the next layer, so a
lost executor only recomputes from the last stored layer and every layer is
an inspectable table. A missing input raises; an empty feed stops after
bronze. A rerun overwrites every layer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carebeam.operators.checks import union_all
from carebeam.plans.bronze import store_bronze
from carebeam.plans.gold import store_gold
from carebeam.plans.silver import read_silver, store_rejected, store_silver
from carebeam.plans.sql_text import with_silver
from carebeam.plans.warehouse import publish, published_from
from carebeam.session import lake_dir, run_timestamp
from carebeam.sources.tables import read_feed

LAYERS = (
    "bronze",
    "silver",
    "rejected",
    "gold_patients",
    "gold_doctors",
    "gold_appointments",
    "summary",
    "warehouse_patients",
    "warehouse_doctors",
    "warehouse_appointments",
)


def run_layers(
    feed: DataFrame, root: str, ingested_at: dt.datetime | None = None, database: str | None = None
) -> dict[str, DataFrame]:
    """Write every layer under ``root``; returns each stored layer read back.

    The warehouse tables go to ``database``, or to the session's warehouse
    database if it is None.
    """
    spark = feed.sparkSession
    ts = ingested_at or run_timestamp()
    bronze = store_bronze(feed, root, ts)
    if bronze.isEmpty():
        return {"bronze": bronze}
    silver = store_silver(bronze, root)
    rejected = store_rejected(silver, root)
    gold = store_gold(read_silver(spark, root), root)
    published = published_from(read_silver(spark, root), gold["doctors"], gold["appointments"])
    warehouse = publish(published, root, database)
    return {
        "bronze": bronze,
        "silver": silver,
        "rejected": rejected,
        "gold_patients": gold["patients"],
        "gold_doctors": gold["doctors"],
        "gold_appointments": gold["appointments"],
        "summary": gold["summary_stats"],
        "warehouse_patients": warehouse["patients"],
        "warehouse_doctors": warehouse["doctors"],
        "warehouse_appointments": warehouse["appointments"],
    }


def layer_row_counts(layers: dict[str, DataFrame]) -> DataFrame:
    """(layer, row_count) for each written layer, in run order."""
    parts = [
        layers[name].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("layer"), "row_count")
        for name in LAYERS
        if name in layers
    ]
    return union_all(parts)


def medallion_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run every layer over the landed feed and report rows per layer."""
    layers = run_layers(read_feed(spark, folder), lake_dir(spark))
    return layer_row_counts(layers)


# DuckDB statement stating the layer counts of a run over a non-empty feed, for checking it.

MEDALLION_RUN_SQL = with_silver(
    """SELECT layer, row_count FROM (VALUES
  ('bronze', (SELECT count(*) FROM appointment_feed)),
  ('silver', (SELECT count(*) FROM silver)),
  ('rejected', (SELECT count(*) FROM silver WHERE patient_name IS NULL)),
  ('gold_patients', (SELECT count(*) FROM (SELECT DISTINCT patient_name, date_of_birth, gender FROM silver))),
  ('gold_doctors', (SELECT count(*) FROM doctors)),
  ('gold_appointments', (SELECT count(*) FROM facts)),
  ('summary', 1),
  ('warehouse_patients', (SELECT count(*) FROM published_patients)),
  ('warehouse_doctors', (SELECT count(*) FROM doctors)),
  ('warehouse_appointments', (SELECT count(*) FROM facts))) AS t(layer, row_count)"""
)
