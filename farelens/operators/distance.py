"""Distance-normalised metrics: yields against all traffic flown over similar distances.

Distances fall into half-open bands of ``settings.distance_band`` miles, labelled by
their midpoint.  There are few bands and traffic is spread unevenly over them, so
band benchmarks are never computed with a window partitioned by band (that would put
most rows in a handful of tasks): they are a grouped aggregate, size-checked and
broadcast back to the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelens.functions import broadcast_if_small, distance_band_midpoint, materialize, ratio
from farelens.operators.markets import POP_MARKET_CTES, adj_pax_miles, pax_miles
from farelens.operators.prepare import BASE_CTES
from farelens.settings import DEFAULT_SETTINGS, Settings

# A band table has one row per band; far fewer than this for any real distances.
BAND_BROADCAST_MAX_ROWS = 100_000


def with_distance_bucket(df: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    return df.withColumn(
        "distance_bucket", distance_band_midpoint(F.col("nonstop_miles"), settings.distance_band)
    )


def band_yields(df: DataFrame, band_col: str, prefix: str) -> DataFrame:
    """Yields of all rows in each band: ``ΣR/Σ(Pm)``, ``ΣT/Σ(Pm)``, ``ΣT/Σ(Am)``.

    Each row weighs in with its own nonstop miles.
    """
    agg = (
        df.where(F.col(band_col).isNotNull())
        .groupBy(band_col)
        .agg(
            F.sum("revenue_day").alias("__r"),
            F.sum("total_revenue_day").alias("__t"),
            F.sum(pax_miles()).alias("__pm"),
            F.sum(adj_pax_miles()).alias("__am"),
        )
    )
    return agg.select(
        band_col,
        ratio(F.col("__r"), F.col("__pm")).alias(f"{prefix}_yield"),
        ratio(F.col("__t"), F.col("__pm")).alias(f"{prefix}_total_yield"),
        ratio(F.col("__t"), F.col("__am")).alias(f"{prefix}_adj_total_yield"),
    )


def distance_bucket_yields(population: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    return band_yields(with_distance_bucket(population, settings), "distance_bucket", "bucket")


def with_metro_distance_bucket(df: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Band of the metro pair's passenger-weighted distance (needs ``metro_distance``)."""
    return df.withColumn(
        "metro_distance_bucket",
        distance_band_midpoint(F.col("metro_distance"), settings.distance_band),
    )


def _band_slice(bands: DataFrame, band_col: str, prefix: str, small: bool) -> DataFrame:
    part = bands.where(F.col("band_kind") == band_col).select(
        F.col("band").alias(band_col),
        F.col("band_yield").alias(f"{prefix}_yield"),
        F.col("band_total_yield").alias(f"{prefix}_total_yield"),
        F.col("band_adj_total_yield").alias(f"{prefix}_adj_total_yield"),
    )
    return F.broadcast(part) if small else part


def band_benchmarks(banded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The distance-band and metro-band benchmark tables of a banded population.

    Both come from one small table (one row per band and kind), written to the
    checkpoint folder and counted once; they are broadcast when within
    ``BAND_BROADCAST_MAX_ROWS``, which any real distances are by far.
    """
    kinds = [
        band_yields(banded, band_col, "band").select(
            F.lit(band_col).alias("band_kind"), F.col(band_col).alias("band"), "band_yield",
            "band_total_yield", "band_adj_total_yield",
        )
        for band_col in ("distance_bucket", "metro_distance_bucket")
    ]
    bands = materialize(kinds[0].unionByName(kinds[1]))
    small = bands.limit(BAND_BROADCAST_MAX_ROWS + 1).count() <= BAND_BROADCAST_MAX_ROWS
    return (
        _band_slice(bands, "distance_bucket", "bucket", small),
        _band_slice(bands, "metro_distance_bucket", "metro_bucket", small),
    )


def with_distance_metrics(enriched: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Add band labels, band benchmarks and every distance premium to each row.

    ``enriched`` needs the row and market yields and the metro-pair yields and
    ``metro_distance`` (see :mod:`farelens.operators.markets`).  It is read several
    times, so it should be a written table (see :func:`farelens.functions.materialize`).
    """
    df = with_metro_distance_bucket(with_distance_bucket(enriched, settings), settings)
    buckets, metro_buckets = band_benchmarks(df)
    df = df.join(buckets, on="distance_bucket", how="left").join(
        metro_buckets, on="metro_distance_bucket", how="left"
    )
    df = df.withColumns(
        {
            "distance_yield_premium": ratio(F.col("yield"), F.col("bucket_yield")),
            "distance_total_yield_premium": ratio(F.col("total_yield"), F.col("bucket_total_yield")),
            "distance_flight_yield_premium": ratio(F.col("adj_total_yield"), F.col("bucket_adj_total_yield")),
            "market_distance_yield_premium": ratio(F.col("market_yield"), F.col("bucket_yield")),
            "market_distance_total_yield_premium": ratio(
                F.col("market_total_yield"), F.col("bucket_total_yield")
            ),
            "market_distance_flight_yield_premium": ratio(
                F.col("market_adj_total_yield"), F.col("bucket_adj_total_yield")
            ),
            "metro_distance_yield_premium": ratio(F.col("yield"), F.col("metro_bucket_yield")),
            "metro_distance_total_yield_premium": ratio(F.col("total_yield"), F.col("metro_bucket_total_yield")),
            "metro_distance_flight_yield_premium": ratio(
                F.col("adj_total_yield"), F.col("metro_bucket_adj_total_yield")
            ),
            "metros_distance_yield_premium": ratio(F.col("metro_yield"), F.col("metro_bucket_yield")),
            "metros_distance_total_yield_premium": ratio(
                F.col("metro_total_yield"), F.col("metro_bucket_total_yield")
            ),
            "metros_distance_flight_yield_premium": ratio(
                F.col("metro_adj_total_yield"), F.col("metro_bucket_adj_total_yield")
            ),
        }
    )
    return with_origin_premiums(df)


# One row per (origin, carrier, band) that occurs: bounded by the rows themselves and
# in practice by airports x carriers x a few dozen bands.
ORIGIN_BAND_BROADCAST_MAX_ROWS = 300_000
_ORIGIN_BAND_KEY = ("origin", "carrier", "distance_bucket")


def origin_band_premiums(banded: DataFrame) -> DataFrame:
    """One row per (origin, carrier, band): the carrier's flight yield there, its premium
    ``k`` over the band's, and the carrier's ``k`` averaged over all its bands at the
    origin, weighted by adjusted passenger-miles.

    ``banded`` needs ``distance_bucket`` and ``bucket_adj_total_yield``.  The sums
    combine map-side, so a hub carrier at its hub reaches the window as one row per
    band, never as all of its markets.
    """
    am = adj_pax_miles()
    agg = banded.groupBy(*_ORIGIN_BAND_KEY).agg(
        F.sum("total_revenue_day").alias("__t"),
        F.sum(am).alias("__am"),
        F.max("bucket_adj_total_yield").alias("bucket_flight_yield"),
    )
    ocb = ratio(F.col("__t"), F.col("__am"))
    k = ratio(F.col("origin_bucket_flight_yield"), F.col("bucket_flight_yield"))
    w_origin = Window.partitionBy("origin", "carrier")
    weighted = F.coalesce(F.col("__am") * F.col("origin_distance_premium"), F.lit(0.0))
    return (
        agg.withColumn("origin_bucket_flight_yield", ocb)
        .withColumn("origin_distance_premium", k)
        .withColumn("origin_average_premium", ratio(F.sum(weighted).over(w_origin), F.sum("__am").over(w_origin)))
        .drop("__t", "__am")
    )


def with_origin_premiums(df: DataFrame) -> DataFrame:
    """Carrier-at-origin band premium ``k``, yield miles and the origin's weighted mean of ``k``.

    ``df`` needs ``distance_bucket`` and ``bucket_adj_total_yield``.  The per-origin
    table is written once and joined back null-safely on (origin, carrier, band), so
    rows without a carrier code keep their group as well.
    """
    table = materialize(origin_band_premiums(df))
    small = table.limit(ORIGIN_BAND_BROADCAST_MAX_ROWS + 1).count() <= ORIGIN_BAND_BROADCAST_MAX_ROWS
    side = table.select(
        *[F.col(c).alias(f"__o_{c}") for c in _ORIGIN_BAND_KEY],
        "origin_bucket_flight_yield",
        "origin_distance_premium",
        "origin_average_premium",
    )
    side = F.broadcast(side) if small else side
    cond = [df[c].eqNullSafe(side[f"__o_{c}"]) for c in _ORIGIN_BAND_KEY]
    out = df.join(side, on=cond, how="left").drop(*[f"__o_{c}" for c in _ORIGIN_BAND_KEY])
    return out.withColumn("yield_miles", adj_pax_miles() * F.col("origin_distance_premium") / F.lit(1000.0))


def distance_bucket(population: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    miles = population.select("nonstop_miles").distinct()
    return with_distance_bucket(miles, settings)


def origin_distance_premium(population: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """One row per (origin, carrier, band): the carrier's flight yield there over the band's."""
    banded = with_distance_bucket(population, settings)
    buckets = broadcast_if_small(band_yields(banded, "distance_bucket", "bucket"), BAND_BROADCAST_MAX_ROWS)
    agg = banded.groupBy("origin", "carrier", "distance_bucket").agg(
        F.sum("total_revenue_day").alias("__t"), F.sum(adj_pax_miles()).alias("__am")
    )
    joined = agg.join(buckets, on="distance_bucket", how="left")
    ocb = ratio(F.col("__t"), F.col("__am"))
    return joined.select(
        "origin",
        "carrier",
        "distance_bucket",
        ocb.alias("origin_bucket_flight_yield"),
        F.col("bucket_adj_total_yield").alias("bucket_flight_yield"),
        ratio(ocb, F.col("bucket_adj_total_yield")).alias("origin_distance_premium"),
    )


# Reference SQL (DuckDB).  ``DISTANCE_CTES`` reads ``mm`` (row, market and metro
# metrics of a population, see ``farelens.operators.markets.POP_MARKET_CTES``) and
# ends in ``dfinal``, one row per population row with every distance metric.
DISTANCE_CTES = """
dist AS (
    SELECT mm.*, 200 * floor(nonstop_miles / 200) + 100 AS distance_bucket,
           200 * floor(metro_distance / 200) + 100 AS metro_distance_bucket
    FROM mm
),
bucket AS (
    SELECT distance_bucket,
           sum(revenue_day) / nullif(sum(pm), 0) AS bucket_yield,
           sum(total_revenue_day) / nullif(sum(pm), 0) AS bucket_total_yield,
           sum(total_revenue_day) / nullif(sum(am), 0) AS bucket_adj_total_yield
    FROM dist GROUP BY distance_bucket
),
mbucket AS (
    SELECT metro_distance_bucket,
           sum(revenue_day) / nullif(sum(pm), 0) AS metro_bucket_yield,
           sum(total_revenue_day) / nullif(sum(pm), 0) AS metro_bucket_total_yield,
           sum(total_revenue_day) / nullif(sum(am), 0) AS metro_bucket_adj_total_yield
    FROM dist WHERE metro_distance_bucket IS NOT NULL GROUP BY metro_distance_bucket
),
ocb AS (
    SELECT origin, carrier, distance_bucket,
           sum(total_revenue_day) / nullif(sum(am), 0) AS origin_bucket_flight_yield
    FROM dist GROUP BY origin, carrier, distance_bucket
),
dd AS (
    SELECT d.*, b.bucket_yield, b.bucket_total_yield, b.bucket_adj_total_yield,
           mb.metro_bucket_yield, mb.metro_bucket_total_yield, mb.metro_bucket_adj_total_yield,
           o.origin_bucket_flight_yield,
           o.origin_bucket_flight_yield / nullif(b.bucket_adj_total_yield, 0) AS origin_distance_premium,
           d.yield / nullif(b.bucket_yield, 0) AS distance_yield_premium,
           d.total_yield / nullif(b.bucket_total_yield, 0) AS distance_total_yield_premium,
           d.adj_total_yield / nullif(b.bucket_adj_total_yield, 0) AS distance_flight_yield_premium,
           d.market_yield / nullif(b.bucket_yield, 0) AS market_distance_yield_premium,
           d.market_total_yield / nullif(b.bucket_total_yield, 0) AS market_distance_total_yield_premium,
           d.market_adj_total_yield / nullif(b.bucket_adj_total_yield, 0) AS market_distance_flight_yield_premium,
           d.yield / nullif(mb.metro_bucket_yield, 0) AS metro_distance_yield_premium,
           d.total_yield / nullif(mb.metro_bucket_total_yield, 0) AS metro_distance_total_yield_premium,
           d.adj_total_yield / nullif(mb.metro_bucket_adj_total_yield, 0) AS metro_distance_flight_yield_premium,
           d.metro_yield / nullif(mb.metro_bucket_yield, 0) AS metros_distance_yield_premium,
           d.metro_total_yield / nullif(mb.metro_bucket_total_yield, 0) AS metros_distance_total_yield_premium,
           d.metro_adj_total_yield / nullif(mb.metro_bucket_adj_total_yield, 0) AS metros_distance_flight_yield_premium
    FROM dist d
    JOIN bucket b ON d.distance_bucket = b.distance_bucket
    LEFT JOIN mbucket mb ON d.metro_distance_bucket = mb.metro_distance_bucket
    JOIN ocb o ON d.origin = o.origin AND d.carrier = o.carrier AND d.distance_bucket = o.distance_bucket
),
oap AS (
    SELECT origin, carrier,
           sum(coalesce(am * origin_distance_premium, 0)) / nullif(sum(am), 0) AS origin_average_premium
    FROM dd GROUP BY origin, carrier
),
dfinal AS (
    SELECT dd.*, dd.am * dd.origin_distance_premium / 1000 AS yield_miles, oap.origin_average_premium
    FROM dd JOIN oap ON dd.origin = oap.origin AND dd.carrier = oap.carrier
)"""

DISTANCE_CTE_NAMES = ("dist", "bucket", "mbucket", "ocb", "dd", "oap", "dfinal")


def _full(select: str) -> str:
    return BASE_CTES + ",\npop AS (SELECT * FROM base)," + POP_MARKET_CTES + "," + DISTANCE_CTES + "\n" + select


_KEY = "origin, dest, carrier, nonstop_miles"
DISTANCE_BUCKET_SQL = _full("SELECT DISTINCT nonstop_miles, distance_bucket FROM dist")
DISTANCE_BUCKET_YIELDS_SQL = _full("SELECT * FROM bucket")
DISTANCE_PREMIUMS_SQL = _full(
    f"SELECT {_KEY}, distance_bucket, distance_yield_premium, distance_total_yield_premium, "
    "distance_flight_yield_premium, market_distance_yield_premium, market_distance_total_yield_premium, "
    "market_distance_flight_yield_premium FROM dfinal"
)
METRO_DISTANCE_BUCKET_SQL = _full("SELECT origin_metro, dest_metro, metro_distance, "
                                  "200 * floor(metro_distance / 200) + 100 AS metro_distance_bucket FROM xm")
METRO_BUCKET_YIELDS_SQL = _full("SELECT * FROM mbucket")
METRO_DISTANCE_PREMIUMS_SQL = _full(
    f"SELECT {_KEY}, metro_distance_bucket, metro_distance_yield_premium, metro_distance_total_yield_premium, "
    "metro_distance_flight_yield_premium, metros_distance_yield_premium, metros_distance_total_yield_premium, "
    "metros_distance_flight_yield_premium FROM dfinal"
)
ORIGIN_DISTANCE_PREMIUM_SQL = _full(
    "SELECT o.origin, o.carrier, o.distance_bucket, o.origin_bucket_flight_yield, "
    "b.bucket_adj_total_yield AS bucket_flight_yield, "
    "o.origin_bucket_flight_yield / nullif(b.bucket_adj_total_yield, 0) AS origin_distance_premium "
    "FROM ocb o JOIN bucket b ON o.distance_bucket = b.distance_bucket"
)
YIELD_MILES_SQL = _full(f"SELECT {_KEY}, yield_miles FROM dfinal")
ORIGIN_AVERAGE_PREMIUM_SQL = _full("SELECT * FROM oap")
