"""Top-k with a dense 1..k rank column.

``orderBy(...).limit(k)`` plans as TakeOrderedAndProject: every task keeps its
own k best rows and only those reach the final merge, so no global sort runs.
The rank is then numbered over the at most k surviving rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list[Column], k: int, columns: list[str]) -> DataFrame:
    best = df.orderBy(*order).limit(k)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select(["rank"] + columns)


def top_k_per_group(df: DataFrame, group: str, order: list[Column], k: int, columns: list[str]) -> DataFrame:
    """The k first rows of every group in one pass.

    The ``rank <= k`` filter over ``row_number`` lets Spark insert a partial
    WindowGroupLimit before the shuffle, so each task forwards at most k rows
    per group and a group holding most of the table never lands whole in one task.
    """
    w = Window.partitionBy(group).orderBy(*order)
    ranked = df.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select([group, "rank"] + columns)
