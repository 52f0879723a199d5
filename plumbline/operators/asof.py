"""The latest value before a moment, or the next one after it, for every row.

Rows are looked at day by day: inside a day a window finds the value, and what other
days contribute is one value per key and day. So no task sorts a key's whole history,
only one of its days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plumbline.functions.exprs import epoch_micros


def nearest_value(rows: DataFrame, keys: list[str], at: str, value: str, name: str, later: bool = False,
                  strictly: bool = False) -> DataFrame:
    """Add `name`: the greatest `value` of rows with the same `keys` at or before the row's time `at`.

    With `later` it is the smallest `value` at or after it. With `strictly` rows of the same time don't
    count. Nulls in `value` are passed over;
    null keys are equal to each other; rows without a time get null.
    """
    best, order, first = (F.min, F.desc, F.desc_nulls_first) if later else (F.max, F.asc, F.asc_nulls_first)
    dated = rows.withColumn("_day", F.to_date(at)).withColumn("_micros", epoch_micros(at))
    days = dated.groupBy(*keys, "_day").agg(best(value).alias("_of_day"))
    before = Window.partitionBy(*keys).orderBy(order("_day")).rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select(*keys, "_day", best("_of_day").over(before).alias(value)).where(
        F.col(value).isNotNull() & F.col("_day").isNotNull())
    # What other days contribute is one more row of the day. It has no time, so it comes before all others.
    inside = Window.partitionBy(*keys, "_day").orderBy(first("_micros")).rangeBetween(
        Window.unboundedPreceding, -1 if strictly else Window.currentRow)
    found = dated.unionByName(carried, allowMissingColumns=True).withColumn(
        name, F.when(F.col("_day").isNotNull(), best(value).over(inside)))
    return found.where("_micros is not null or _day is null").select(*rows.columns, name)
