"""How many different baskets and outlets were active over any range of days.

Daily numbers of different things can't be added up, as one outlet sells on many days.  Daily
sketches can: a range is answered by merging one small row for each day and channel, without
the sales lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A sketch takes at most 64 KB, with a standard error of 0.4 %.
SKETCH_BITS = 16


def daily_reach(sales: DataFrame) -> DataFrame:
    """Sketches of the baskets and outlets of each business date and channel, with the number of lines."""
    # Hashed first, as a sketch would leave out empty text.
    sketch = lambda c: F.hll_sketch_agg(F.when(F.col(c).isNotNull(), F.xxhash64(c)), SKETCH_BITS)
    dated = sales.where("business_date is not null").groupBy("business_date", "channel")
    return dated.agg(sketch("basket_id").alias("baskets"), sketch("outlet_code").alias("outlets"), F.count("*").alias("sales_lines"))


def rolling_reach(daily: DataFrame, calendar: DataFrame, days: int = 28) -> DataFrame:
    """For each calendar date and channel, the baskets and outlets of the ``days`` days up to that date."""
    if days < 1:
        raise ValueError("a window has at least one day")
    covers = F.explode(F.sequence("business_date", F.date_add("business_date", days - 1))).alias("calendar_date")
    windows = daily.select(covers, "channel", "baskets", "outlets", "sales_lines").join(calendar.select("calendar_date"), "calendar_date")
    size = lambda c: F.hll_sketch_estimate(F.hll_union_agg(c)).cast("double")
    return windows.groupBy("calendar_date", "channel").agg(size("baskets").alias("approx_baskets"), size("outlets").alias("approx_outlets"), F.sum("sales_lines").alias("sales_lines"))
