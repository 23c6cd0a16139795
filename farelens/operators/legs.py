"""What each flight leg carries and earns, from the airports each trip runs through.

A ticket's route lists its airports in travel order, joined by ``:``.  Every two
neighbours that differ are a leg.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelens.functions import broadcast_if_small, materialize, ratio
from farelens.settings import DEFAULT_SETTINGS, Settings

ROUTE = ("airport_group", "carrier")


def pair_miles(tickets: DataFrame) -> DataFrame:
    """The longest published nonstop distance of each airport pair, whatever the direction."""
    return (
        tickets.where("nonstop_miles IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL")
        .groupBy(F.least("origin", "dest").alias("one_end"), F.greatest("origin", "dest").alias("other_end"))
        .agg(F.max("nonstop_miles").alias("leg_miles"))
    )


def leg_revenue(valid_tickets: DataFrame, days: int, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Each carrier's daily passengers and fare revenue on every directional leg.

    ``valid_tickets`` has a column ``airport_group`` with the route.  A fare is split over
    the legs of its trip by their ``leg_miles`` (see :func:`pair_miles`), or evenly where the
    distance of any leg is unknown or 0.  A leg that a trip flies twice counts twice.
    ``local_pax_day`` are the passengers whose whole trip is that leg.  A record without a
    leg, as with a single airport or no route, counts nowhere.

    Trips of one carrier over one route split their fares alike, so they are added up
    before they are cut into legs, and the rows that follow are bounded by the routes flown.
    """
    routes = valid_tickets.groupBy(*ROUTE).agg(
        F.sum(F.coalesce("passengers", F.lit(0))).alias("pax"), F.sum(F.coalesce("market_fare", F.lit(0))).cast("double").alias("fare"))
    stops = F.split("airport_group", ":")
    neighbours = F.arrays_zip(
        F.slice(stops, F.lit(1), F.size(stops) - 1).alias("leg_origin"), F.slice(stops, F.lit(2), F.size(stops) - 1).alias("leg_dest"))
    legs = (
        routes.withColumn("legs", F.filter(neighbours, lambda leg: leg["leg_origin"] != leg["leg_dest"]))
        .select(*ROUTE, "pax", "fare", F.size("legs").alias("n_legs"), F.explode("legs").alias("leg"))
        .select(*ROUTE, "pax", "fare", "n_legs", "leg.*")
        .withColumns({"one_end": F.least("leg_origin", "leg_dest"), "other_end": F.greatest("leg_origin", "leg_dest")})
        .join(broadcast_if_small(materialize(pair_miles(valid_tickets))), ["one_end", "other_end"], "left")
    )
    # A window holds the legs of one route.
    trip = Window.partitionBy(*ROUTE)
    by_miles = F.min(F.coalesce("leg_miles", F.lit(0.0))).over(trip) > 0
    part = F.when(by_miles, F.col("leg_miles") / F.sum("leg_miles").over(trip)).otherwise(1 / F.col("n_legs"))
    sums = legs.withColumn("part", part).groupBy("leg_origin", "leg_dest", "carrier").agg(
        F.max("leg_miles").alias("leg_miles"), F.sum("pax").alias("pax"),
        F.sum(F.when(F.col("n_legs") == 1, F.col("pax")).otherwise(0)).alias("local_pax"),
        F.sum(F.col("fare") * F.col("part")).alias("revenue"),
    )
    daily = lambda name: ratio(F.col(name) * F.lit(settings.sample_scale), F.lit(days)).alias(f"{name}_day")
    return sums.select("leg_origin", "leg_dest", "carrier", "leg_miles", daily("pax"), daily("local_pax"), daily("revenue"))


# Reference SQL (DuckDB) over the stored tables.
LEG_REVENUE_SQL = """
WITH days AS (
    SELECT sum(date_diff('day', make_date(year, quarter * 3 - 2, 1),
                         CAST(make_date(year, quarter * 3 - 2, 1) + INTERVAL 3 MONTH AS DATE))) AS n
    FROM (SELECT DISTINCT year, quarter FROM market_tickets)
),
records AS (
    SELECT row_number() OVER () AS record, * FROM market_tickets
    WHERE ticket_carrier IS NULL OR ticket_carrier NOT IN ('--', '99')
),
directed AS (
    SELECT origin AS a, dest AS b, nonstop_miles FROM records UNION ALL SELECT dest, origin, nonstop_miles FROM records
),
miles AS (SELECT a, b, max(nonstop_miles) AS leg_miles FROM directed GROUP BY a, b),
stops AS (
    SELECT record, ticket_carrier AS carrier, coalesce(passengers, 0) AS pax, coalesce(market_fare, 0) AS fare,
           unnest(string_split(airport_group, ':')) AS airport, generate_subscripts(string_split(airport_group, ':'), 1) AS place
    FROM records
),
legs AS (
    SELECT s.*, e.airport AS next_airport, m.leg_miles
    FROM stops s JOIN stops e ON s.record = e.record AND e.place = s.place + 1 AND e.airport <> s.airport
    LEFT JOIN miles m ON m.a = s.airport AND m.b = e.airport
),
trips AS (
    SELECT record, count(*) AS n_legs, sum(leg_miles) AS all_miles, bool_and(coalesce(leg_miles, 0) > 0) AS known
    FROM legs GROUP BY record
)
SELECT airport AS leg_origin, next_airport AS leg_dest, carrier, max(leg_miles) AS leg_miles,
       10 * sum(pax) / (SELECT n FROM days) AS pax_day,
       10 * sum(CASE WHEN n_legs = 1 THEN pax ELSE 0 END) / (SELECT n FROM days) AS local_pax_day,
       10 * sum(CASE WHEN known THEN fare * leg_miles / all_miles ELSE fare / n_legs END) / (SELECT n FROM days) AS revenue_day
FROM legs JOIN trips USING (record) GROUP BY ALL"""
