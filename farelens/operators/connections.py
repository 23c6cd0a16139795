"""Where passengers change planes, from the airports each trip runs through.

A ticket's route lists its airports in travel order, joined by ``:``.  The first and the
last are where the trip starts and ends; those between are connections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.functions import ratio
from farelens.settings import DEFAULT_SETTINGS, Settings


def connecting_traffic(valid_tickets: DataFrame, days: int, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Each carrier's daily connecting and local passengers at every airport.

    ``valid_tickets`` has a column ``airport_group`` with the route.  A record counts once
    at an airport as connecting and once as local, however often its route names it.
    ``connecting_share`` is NULL where both are 0.  A record without a route counts nowhere.

    Records are split into airports inside their task and added up there first, so a hub
    reaches the shuffle as one row per carrier and task.
    """
    stops = F.split("airport_group", ":")
    visits = valid_tickets.select(
        "carrier", F.coalesce("passengers", F.lit(0)).alias("n"), stops.alias("stops"),
        F.explode(F.array_distinct(stops)).alias("airport"),
    )
    local = (F.col("airport") == F.col("stops")[0]) | (F.col("airport") == F.element_at("stops", -1))
    between = F.array_contains(F.slice("stops", F.lit(2), F.greatest(F.size("stops") - 2, F.lit(0))), F.col("airport"))
    sums = visits.groupBy("airport", "carrier").agg(
        F.sum(F.when(between, F.col("n")).otherwise(0)).alias("connecting"),
        F.sum(F.when(local, F.col("n")).otherwise(0)).alias("local"),
    )
    scale = F.lit(settings.sample_scale)
    return sums.select(
        "airport", "carrier",
        ratio(F.col("connecting") * scale, F.lit(days)).alias("connecting_pax_day"),
        ratio(F.col("local") * scale, F.lit(days)).alias("local_pax_day"),
        ratio(F.col("connecting"), F.col("connecting") + F.col("local")).alias("connecting_share"),
    )


# Reference SQL (DuckDB) over the stored tables.
CONNECTING_TRAFFIC_SQL = """
WITH days AS (
    SELECT sum(date_diff('day', make_date(year, quarter * 3 - 2, 1),
                         CAST(make_date(year, quarter * 3 - 2, 1) + INTERVAL 3 MONTH AS DATE))) AS n
    FROM (SELECT DISTINCT year, quarter FROM market_tickets)
),
trips AS (
    SELECT ticket_carrier AS carrier, coalesce(passengers, 0) AS n, string_split(airport_group, ':') AS stops
    FROM market_tickets WHERE ticket_carrier IS NULL OR ticket_carrier NOT IN ('--', '99')
),
visits AS (
    SELECT unnest(list_distinct([stops[1], stops[-1]])) AS airport, carrier, 0 AS connecting, n AS local_n FROM trips
    UNION ALL
    SELECT unnest(list_distinct(stops[2:-2])) AS airport, carrier, n, 0 FROM trips
)
SELECT airport, carrier, sum(connecting) * 10 / (SELECT n FROM days) AS connecting_pax_day,
       sum(local_n) * 10 / (SELECT n FROM days) AS local_pax_day,
       sum(connecting) / nullif(sum(connecting) + sum(local_n), 0) AS connecting_share
FROM visits GROUP BY airport, carrier"""
