"""Shipments conformed for the same metrics as games: components per supplier, nation and month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slicewise.operators.metrics import member_insights
from slicewise.spec import SHIPMENTS

RETURNED = "R"


def conform_shipments(lines: DataFrame, suppliers: DataFrame, nations: DataFrame) -> DataFrame:
    """Returned and kept quantity of every distinct line, with its supplier's nation and its ship month.

    Lines without a ship date or a known nation are left out; a missing quantity counts as 0.
    """
    homes = suppliers.join(nations, suppliers["s_nationkey"] == nations["n_nationkey"]).select("s_suppkey", F.col("n_name").alias("nation"))
    distinct = lines.where("l_shipdate is not null and l_suppkey is not null").distinct()
    quantity = F.coalesce(F.nanvl(F.col("l_quantity").cast("double"), F.lit(0.0)), F.lit(0.0))
    returned = F.coalesce(F.col("l_returnflag") == RETURNED, F.lit(False))
    return distinct.join(homes.where("nation is not null"), F.col("l_suppkey") == F.col("s_suppkey")).select(
        F.year("l_shipdate").alias("year"),
        F.month("l_shipdate").alias("month"),
        "nation",
        F.col("l_suppkey").alias("supplier"),
        F.when(returned, quantity).otherwise(0.0).alias("returned_quantity"),
        F.when(returned, 0.0).otherwise(quantity).alias("kept_quantity"),
    )


def supplier_insights(shipments: DataFrame) -> DataFrame:
    """Monthly totals per nation, the share returned and the dependence on the leading supplier."""
    return member_insights(shipments, SHIPMENTS).select(
        *SHIPMENTS.group_keys,
        "returned_quantity",
        "total_quantity",
        F.col("first_share").alias("return_share"),
        F.col("top_total_quantity").alias("top_supplier_quantity"),
        F.col("top_share").alias("top_supplier_share"),
        "high_dependency_flag",
        "rolling_std_total",
    )
