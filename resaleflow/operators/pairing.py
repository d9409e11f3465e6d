"""One event that two registers report under different dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pair_in_order(events: DataFrame, item: list[str], is_first: Column, month: str, value: str, within: int) -> DataFrame:
    """Pairs of months in which the first and the second register report the
    same item, each with the highest ``value``: ``item``, ``first`` and
    ``second``, both structs of ``number``, ``month`` and ``value``.

    Events of one register, item and month count as one. First events take
    partners in order: each takes the earliest second event not yet taken, of
    its own month or up to ``within`` months later. So every event is in one
    pair at most. Nulls in ``item`` are equal; events without a month are left
    out.

    Repeated events are merged before anything is gathered, so an item's lists
    are no longer than the number of months.
    """
    kind = f"struct<number:int,month:date,value:{events.schema[value].dataType.simpleString()}>"
    one_each = events.where(F.col(month).isNotNull()).groupBy(*item, is_first.alias("is_first"), month).agg(F.max(value).alias("value"))
    number = F.year(month) * 12 + F.month(month)
    event = F.struct(number.alias("number"), F.col(month).alias("month"), "value")
    lists = one_each.groupBy(*item).agg(
        F.sort_array(F.collect_list(F.when(F.col("is_first"), event))).alias("firsts"),
        F.sort_array(F.collect_list(F.when(~F.col("is_first"), event))).alias("seconds"),
    )

    def take(state: Column, first: Column) -> Column:
        # Second events before this one are too early for all that follow.
        free = F.filter(state["free"], lambda second: second["number"] >= first["number"])
        taken = F.coalesce(F.get(free, 0)["number"] <= first["number"] + within, F.lit(False))
        pair = F.array(F.struct(first.alias("first"), F.get(free, 0).alias("second")))
        return F.struct(
            F.when(taken, F.slice(free, 2, F.size(free))).otherwise(free).alias("free"),
            F.when(taken, F.concat(state["pairs"], pair)).otherwise(state["pairs"]).alias("pairs"),
        )

    start = F.struct(F.col("seconds").alias("free"), F.array().cast(f"array<struct<first:{kind},second:{kind}>>").alias("pairs"))
    pairs = lists.select(*item, F.explode(F.aggregate("firsts", start, take, lambda state: state["pairs"])).alias("pair"))
    return pairs.select(*item, "pair.*")
