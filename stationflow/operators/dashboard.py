"""Weather and air quality together, by country and day with all totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEVELS = {"country_day": ("country", "date"), "country": ("country",), "day": ("date",), "all": ()}
MEANS = {"mean_temp": "temp_c", "mean_pm2_5": "pm2_5", "rainy_pm2_5": "rainy_pm2_5"}


def totals(joined: DataFrame) -> DataFrame:
    """One row per group of each level for ``joined(country, date, id, temp_c, pm2_5, rainy)``.

    ``level`` says what a row groups by: ``country_day``, ``country``, ``day`` or ``all``; the
    other columns of the two are null. A null country or date is a group of its own. Means
    leave out null and NaN. Observations are first added up by station, country and
    day, so the four levels are computed from those sums alone.
    """
    values = joined.withColumn("rainy_pm2_5", F.when(F.col("rainy"), F.col("pm2_5")))
    sums = [F.count(F.lit(1)).alias("observations")]
    for source in MEANS.values():
        usable = F.when(~F.isnan(source), F.col(source))
        sums += [F.sum(usable).alias(f"sum_{source}"), F.count(usable).alias(f"n_{source}")]
    days = values.groupBy("country", "date", "id").agg(*sums)
    sets = [[F.col(c) for c in by] for by in LEVELS.values()]
    means = [F.try_divide(F.sum(f"sum_{source}"), F.sum(f"n_{source}")).alias(name) for name, source in MEANS.items()]
    grouped = days.groupingSets(sets, "country", "date").agg(
        F.grouping("country").alias("all_countries"),
        F.grouping("date").alias("all_dates"),
        F.sum("observations").alias("observations"),
        F.count_distinct("id").alias("stations"),
        *means,
    )
    level = F.coalesce(
        *(F.when((F.col("all_countries") == int("country" not in by)) & (F.col("all_dates") == int("date" not in by)), F.lit(name)) for name, by in LEVELS.items())
    )
    return grouped.select(level.alias("level"), "country", "date", "observations", "stations", *MEANS)
