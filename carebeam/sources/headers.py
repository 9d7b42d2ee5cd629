"""Column names of delivered files in the form reports use."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carebeam.functions.nulls import WHITE_SPACE_CHARS, strip_white_space
from carebeam.sources.text_lines import drop_carriage_return, split_outside_quotes, unquote


def normalized_name(name: Column) -> Column:
    """Lower-case text without outer white space, each space inside as an underscore."""
    return F.replace(F.lower(strip_white_space(name)), F.lit(" "), F.lit("_"))


def header_names(lines: DataFrame) -> DataFrame:
    """Each column name on line 1 of each file in ``lines``, and the name reports use.

    ``collides`` marks names that another column of the file has too.
    """
    first = lines.where("line_no = 1")
    fields = F.transform(split_outside_quotes(drop_carriage_return(F.col("line"))), unquote)
    named = first.select("source_file", F.posexplode(fields).alias("position", "delivered_name"))
    named = named.withColumn("column_name", normalized_name(F.col("delivered_name")))
    same = Window.partitionBy("source_file", "column_name")
    return named.select(
        "source_file",
        (F.col("position") + 1).cast("int").alias("position"),
        "delivered_name",
        "column_name",
        (F.count(F.lit(1)).over(same) > 1).alias("collides"),
    )


def with_normalized_names(table: DataFrame) -> DataFrame:
    """``table`` under its normalised column names; names that would collide raise ``ValueError``."""
    names = [name.strip(WHITE_SPACE_CHARS).lower().replace(" ", "_") for name in table.columns]
    repeated = sorted(name for name, n in Counter(names).items() if n > 1)
    if repeated:
        raise ValueError(f"several columns would be named {', '.join(repeated)}")
    return table.toDF(*names)
