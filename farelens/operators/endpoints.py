"""Endpoint metrics: each carrier's traffic, fares and yields at an airport or metro.

An endpoint has a kind -- ``origin``, ``dest``, ``origin_metro`` or ``dest_metro`` --
and the row's value in that column.  For each kind the carrier profile is one
aggregation over the population (combined map-side, so a hub airport is no hot
spot), the all-carrier and non-ULCC benchmarks are windows over that small
aggregate, and the result is joined back to carrier-market rows on
(endpoint, carrier).

Unlike the market metrics, an undefined ratio here is 0, not NULL, and an
ultra-low-cost carrier gets 0 in every ex-ULCC column rather than a comparison.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelens.functions import materialize, ratio, ratio_or_zero
from farelens.operators.markets import pax_miles
from farelens.operators.prepare import BASE_CTES

ENDPOINT_KINDS = ("origin", "dest", "origin_metro", "dest_metro")
PROFILE = ("pax_day", "fare_pax", "total_fare_pax", "adj_fare_pax", "yield", "total_yield", "adj_total_yield")
SHARE_PREMIUMS = ("endpoint_share", "yield_premium", "total_yield_premium", "flight_yield_premium")
EX_ULCC = tuple(f"ex_ulcc_{c}" for c in PROFILE) + (
    "ex_ulcc_share",
    "ex_ulcc_yield_premium",
    "ex_ulcc_total_yield_premium",
    "ex_ulcc_flight_yield_premium",
)
BENCHMARK = tuple(f"endpoint_{c}" for c in PROFILE)

# The endpoint table has one row per (kind, endpoint, carrier): at most four per
# carrier-market row, in practice a few per airport and carrier.  Broadcast up to
# this many rows (about 300 bytes each); beyond it the join is shuffled.
ENDPOINT_BROADCAST_MAX_ROWS = 300_000


def _profile(p: Column, a: Column, r: Column, t: Column, pm: Column) -> list[Column]:
    """The seven profile values of a group from its sums, undefined ratios as 0."""
    fare = ratio_or_zero(r, p)
    total_fare = ratio_or_zero(t, p)
    adj_fare = ratio_or_zero(t, a)
    miles_pax = ratio(pm, p)
    return [
        p,
        fare,
        total_fare,
        adj_fare,
        ratio_or_zero(fare, miles_pax),
        ratio_or_zero(total_fare, miles_pax),
        ratio_or_zero(adj_fare, miles_pax),
    ]


def stacked_endpoints(population: DataFrame, kinds: Sequence[str] = ENDPOINT_KINDS) -> DataFrame:
    """One row per (population row, endpoint kind): the endpoint's value and the row's measures.

    Every kind then shares one aggregation, instead of one per kind.
    """
    pairs = F.array(*[F.struct(F.lit(k).alias("endpoint_kind"), F.col(k).alias("endpoint")) for k in kinds])
    return population.select(
        F.inline(pairs),
        "carrier",
        "is_ulcc",
        "pax_day",
        "adj_pax_day",
        "revenue_day",
        "total_revenue_day",
        pax_miles().alias("__pm_row"),
    )


def _sums() -> list[Column]:
    return [
        F.sum("pax_day").alias("__p"),
        F.sum("adj_pax_day").alias("__a"),
        F.sum("revenue_day").alias("__r"),
        F.sum("total_revenue_day").alias("__t"),
        F.sum("__pm_row").alias("__pm"),
    ]


def _carrier_sums(population: DataFrame, kinds: Sequence[str]) -> DataFrame:
    return stacked_endpoints(population, kinds).groupBy("endpoint_kind", "endpoint", "carrier").agg(
        *_sums(), F.max(F.col("is_ulcc").cast("int")).cast("boolean").alias("is_ulcc")
    )


def endpoint_metrics(population: DataFrame, kinds: Sequence[str] = ENDPOINT_KINDS) -> DataFrame:
    """One row per (endpoint_kind, endpoint, carrier) with profile, benchmark, share and premiums.

    ``population`` needs the base-table columns and ``is_ulcc``.  The carrier sums
    combine map-side, so a hub airport reaches the window as one row per carrier.
    """
    sums = _carrier_sums(population, kinds)
    w = Window.partitionBy("endpoint_kind", "endpoint")
    ex = ~F.col("is_ulcc")
    cols = {}
    for name, c in zip(PROFILE, _profile(*[F.col(x) for x in ("__p", "__a", "__r", "__t", "__pm")])):
        cols[name] = c
    all_sums = [F.sum(F.col(x)).over(w) for x in ("__p", "__a", "__r", "__t", "__pm")]
    for name, c in zip(BENCHMARK, _profile(*all_sums)):
        cols[name] = c
    ex_sums = [F.sum(F.when(ex, F.col(x))).over(w) for x in ("__p", "__a", "__r", "__t", "__pm")]
    ex_sums = [F.coalesce(s, F.lit(0.0)) for s in ex_sums]
    for name, c in zip(EX_ULCC[:7], _profile(*ex_sums)):
        cols[name] = F.when(ex, c).otherwise(F.lit(0.0))
    df = sums.withColumns(cols)
    df = df.withColumns(
        {
            "endpoint_share": ratio_or_zero(F.col("pax_day"), F.col("endpoint_pax_day")),
            "yield_premium": ratio_or_zero(F.col("yield"), F.col("endpoint_yield")),
            "total_yield_premium": ratio_or_zero(F.col("total_yield"), F.col("endpoint_total_yield")),
            "flight_yield_premium": ratio_or_zero(F.col("adj_total_yield"), F.col("endpoint_adj_total_yield")),
            "ex_ulcc_share": F.when(ex, ratio_or_zero(F.col("pax_day"), F.col("ex_ulcc_pax_day"))).otherwise(0.0),
            "ex_ulcc_yield_premium": F.when(
                ex, ratio_or_zero(F.col("yield"), F.col("ex_ulcc_yield"))
            ).otherwise(0.0),
            "ex_ulcc_total_yield_premium": F.when(
                ex, ratio_or_zero(F.col("total_yield"), F.col("ex_ulcc_total_yield"))
            ).otherwise(0.0),
            "ex_ulcc_flight_yield_premium": F.when(
                ex, ratio_or_zero(F.col("adj_total_yield"), F.col("ex_ulcc_adj_total_yield"))
            ).otherwise(0.0),
        }
    )
    return df.drop("__p", "__a", "__r", "__t", "__pm")


def carrier_endpoint_profile(population: DataFrame) -> DataFrame:
    return endpoint_metrics(population).select("endpoint_kind", "endpoint", "carrier", *PROFILE)


def endpoint_share_premiums(population: DataFrame) -> DataFrame:
    return endpoint_metrics(population).select("endpoint_kind", "endpoint", "carrier", *SHARE_PREMIUMS)


def endpoint_ex_ulcc(population: DataFrame) -> DataFrame:
    return endpoint_metrics(population).select("endpoint_kind", "endpoint", "carrier", *EX_ULCC)


def endpoint_benchmark(population: DataFrame) -> DataFrame:
    agg = stacked_endpoints(population).groupBy("endpoint_kind", "endpoint").agg(*_sums())
    values = _profile(*[F.col(x) for x in ("__p", "__a", "__r", "__t", "__pm")])
    return agg.select("endpoint_kind", "endpoint", *[v.alias(n) for n, v in zip(BENCHMARK, values)])


def attached_names(kind: str) -> dict[str, str]:
    """Column names of one kind's endpoint values once attached to carrier-market rows.

    The carrier's own profile becomes ``{kind}_carrier_<value>``, the benchmark
    ``{kind}_<value>``, shares and premiums ``{kind}_share``, ``{kind}_<premium>`` and
    the ex-ULCC values ``{kind}_ex_ulcc_<value>``.
    """
    names = {c: f"{kind}_carrier_{c}" for c in PROFILE}
    names.update({c: f"{kind}_{c[len('endpoint_'):]}" for c in BENCHMARK})
    names.update(
        {
            "endpoint_share": f"{kind}_share",
            "yield_premium": f"{kind}_yield_premium",
            "total_yield_premium": f"{kind}_total_yield_premium",
            "flight_yield_premium": f"{kind}_flight_yield_premium",
        }
    )
    names.update({c: f"{kind}_{c}" for c in EX_ULCC})
    return names


def with_endpoint_metrics(
    rows: DataFrame, population: DataFrame, kinds: Sequence[str] = ENDPOINT_KINDS
) -> DataFrame:
    """Attach every endpoint value of the given kinds to each carrier-market row.

    The (kind, endpoint, carrier) table is written to the checkpoint folder once and
    its rows counted; each kind's slice is broadcast when the table is within
    ``ENDPOINT_BROADCAST_MAX_ROWS``, otherwise joined by a shuffled join.  Every row
    finds its (endpoint, carrier) group, since the groups come from the same
    population, so the left joins keep each row exactly once.
    """
    table = materialize(endpoint_metrics(population, kinds))
    small = table.limit(ENDPOINT_BROADCAST_MAX_ROWS + 1).count() <= ENDPOINT_BROADCAST_MAX_ROWS
    out = rows
    for kind in kinds:
        names = attached_names(kind)
        metrics = table.where(F.col("endpoint_kind") == kind).select(
            F.col("endpoint").alias(kind),
            F.col("carrier"),
            *[F.col(src).alias(dst) for src, dst in names.items()],
        )
        out = out.join(F.broadcast(metrics) if small else metrics, on=[kind, "carrier"], how="left")
    return out


# Reference SQL (DuckDB) over the full population.
ENDPOINT_CTES = """
ep_rows AS (
    SELECT k.endpoint_kind,
           CASE k.endpoint_kind WHEN 'origin' THEN origin WHEN 'dest' THEN dest
                WHEN 'origin_metro' THEN origin_metro ELSE dest_metro END AS endpoint,
           carrier, is_ulcc, pax_day, adj_pax_day, revenue_day, total_revenue_day,
           pax_day * nonstop_miles AS pm
    FROM pop CROSS JOIN (VALUES ('origin'), ('dest'), ('origin_metro'), ('dest_metro')) k(endpoint_kind)
),
ep_c AS (
    SELECT endpoint_kind, endpoint, carrier, bool_or(is_ulcc) AS is_ulcc,
           sum(pax_day) AS p, sum(adj_pax_day) AS a, sum(revenue_day) AS r,
           sum(total_revenue_day) AS t, sum(pm) AS pm
    FROM ep_rows GROUP BY endpoint_kind, endpoint, carrier
),
ep_e AS (
    SELECT endpoint_kind, endpoint, sum(p) AS p, sum(a) AS a, sum(r) AS r, sum(t) AS t, sum(pm) AS pm,
           coalesce(sum(p) FILTER (WHERE NOT is_ulcc), 0) AS xp,
           coalesce(sum(a) FILTER (WHERE NOT is_ulcc), 0) AS xa,
           coalesce(sum(r) FILTER (WHERE NOT is_ulcc), 0) AS xr,
           coalesce(sum(t) FILTER (WHERE NOT is_ulcc), 0) AS xt,
           coalesce(sum(pm) FILTER (WHERE NOT is_ulcc), 0) AS xpm
    FROM ep_c GROUP BY endpoint_kind, endpoint
),
ep_c1 AS (
    SELECT endpoint_kind, endpoint, carrier, is_ulcc, p AS pax_day,
           coalesce(r / nullif(p, 0), 0) AS fare_pax,
           coalesce(t / nullif(p, 0), 0) AS total_fare_pax,
           coalesce(t / nullif(a, 0), 0) AS adj_fare_pax,
           pm / nullif(p, 0) AS miles_pax
    FROM ep_c
),
ep_c2 AS (
    SELECT *, coalesce(fare_pax / nullif(miles_pax, 0), 0) AS yield,
           coalesce(total_fare_pax / nullif(miles_pax, 0), 0) AS total_yield,
           coalesce(adj_fare_pax / nullif(miles_pax, 0), 0) AS adj_total_yield
    FROM ep_c1
),
ep_e1 AS (
    SELECT endpoint_kind, endpoint, p AS endpoint_pax_day,
           coalesce(r / nullif(p, 0), 0) AS endpoint_fare_pax,
           coalesce(t / nullif(p, 0), 0) AS endpoint_total_fare_pax,
           coalesce(t / nullif(a, 0), 0) AS endpoint_adj_fare_pax,
           pm / nullif(p, 0) AS e_miles,
           xp AS ex_ulcc_pax_day,
           coalesce(xr / nullif(xp, 0), 0) AS ex_ulcc_fare_pax,
           coalesce(xt / nullif(xp, 0), 0) AS ex_ulcc_total_fare_pax,
           coalesce(xt / nullif(xa, 0), 0) AS ex_ulcc_adj_fare_pax,
           xpm / nullif(xp, 0) AS x_miles
    FROM ep_e
),
ep_e2 AS (
    SELECT *,
           coalesce(endpoint_fare_pax / nullif(e_miles, 0), 0) AS endpoint_yield,
           coalesce(endpoint_total_fare_pax / nullif(e_miles, 0), 0) AS endpoint_total_yield,
           coalesce(endpoint_adj_fare_pax / nullif(e_miles, 0), 0) AS endpoint_adj_total_yield,
           coalesce(ex_ulcc_fare_pax / nullif(x_miles, 0), 0) AS ex_ulcc_yield,
           coalesce(ex_ulcc_total_fare_pax / nullif(x_miles, 0), 0) AS ex_ulcc_total_yield,
           coalesce(ex_ulcc_adj_fare_pax / nullif(x_miles, 0), 0) AS ex_ulcc_adj_total_yield
    FROM ep_e1
),
ep AS (
    SELECT c.*, e.endpoint_pax_day, e.endpoint_fare_pax, e.endpoint_total_fare_pax,
           e.endpoint_adj_fare_pax, e.endpoint_yield, e.endpoint_total_yield, e.endpoint_adj_total_yield,
           coalesce(c.pax_day / nullif(e.endpoint_pax_day, 0), 0) AS endpoint_share,
           coalesce(c.yield / nullif(e.endpoint_yield, 0), 0) AS yield_premium,
           coalesce(c.total_yield / nullif(e.endpoint_total_yield, 0), 0) AS total_yield_premium,
           coalesce(c.adj_total_yield / nullif(e.endpoint_adj_total_yield, 0), 0) AS flight_yield_premium,
           CASE WHEN c.is_ulcc THEN 0 ELSE e.ex_ulcc_pax_day END AS ex_ulcc_pax_day,
           CASE WHEN c.is_ulcc THEN 0 ELSE e.ex_ulcc_fare_pax END AS ex_ulcc_fare_pax,
           CASE WHEN c.is_ulcc THEN 0 ELSE e.ex_ulcc_total_fare_pax END AS ex_ulcc_total_fare_pax,
           CASE WHEN c.is_ulcc THEN 0 ELSE e.ex_ulcc_adj_fare_pax END AS ex_ulcc_adj_fare_pax,
           CASE WHEN c.is_ulcc THEN 0 ELSE e.ex_ulcc_yield END AS ex_ulcc_yield,
           CASE WHEN c.is_ulcc THEN 0 ELSE e.ex_ulcc_total_yield END AS ex_ulcc_total_yield,
           CASE WHEN c.is_ulcc THEN 0 ELSE e.ex_ulcc_adj_total_yield END AS ex_ulcc_adj_total_yield,
           CASE WHEN c.is_ulcc THEN 0 ELSE coalesce(c.pax_day / nullif(e.ex_ulcc_pax_day, 0), 0) END AS ex_ulcc_share,
           CASE WHEN c.is_ulcc THEN 0 ELSE coalesce(c.yield / nullif(e.ex_ulcc_yield, 0), 0) END AS ex_ulcc_yield_premium,
           CASE WHEN c.is_ulcc THEN 0 ELSE coalesce(c.total_yield / nullif(e.ex_ulcc_total_yield, 0), 0) END AS ex_ulcc_total_yield_premium,
           CASE WHEN c.is_ulcc THEN 0 ELSE coalesce(c.adj_total_yield / nullif(e.ex_ulcc_adj_total_yield, 0), 0) END AS ex_ulcc_flight_yield_premium
    FROM ep_c2 c JOIN ep_e2 e ON c.endpoint_kind = e.endpoint_kind AND c.endpoint = e.endpoint
)"""

_FULL = BASE_CTES + """,
pop AS (SELECT * FROM base),""" + ENDPOINT_CTES + "\n"

CARRIER_ENDPOINT_PROFILE_SQL = _FULL + "SELECT endpoint_kind, endpoint, carrier, " + ", ".join(PROFILE) + " FROM ep"
ENDPOINT_BENCHMARK_SQL = _FULL + "SELECT endpoint_kind, endpoint, " + ", ".join(BENCHMARK) + " FROM ep_e2"
ENDPOINT_SHARE_PREMIUMS_SQL = (
    _FULL + "SELECT endpoint_kind, endpoint, carrier, " + ", ".join(SHARE_PREMIUMS) + " FROM ep"
)
ENDPOINT_EX_ULCC_SQL = _FULL + "SELECT endpoint_kind, endpoint, carrier, " + ", ".join(EX_ULCC) + " FROM ep"

ENDPOINT_CTE_NAMES = ("ep_rows", "ep_c", "ep_e", "ep_c1", "ep_c2", "ep_e1", "ep_e2", "ep")


def _enrichment_sql() -> str:
    """Each population row with the endpoint values of all four kinds attached by name."""
    cols = ["p.origin", "p.dest", "p.carrier", "p.nonstop_miles", "p.origin_metro", "p.dest_metro"]
    joins = []
    for i, kind in enumerate(ENDPOINT_KINDS):
        alias = f"e{i}"
        cols += [f"{alias}.{src} AS {dst}" for src, dst in attached_names(kind).items()]
        joins.append(
            f"LEFT JOIN ep {alias} ON {alias}.endpoint_kind = '{kind}' AND {alias}.endpoint = p.{kind} "
            f"AND {alias}.carrier = p.carrier"
        )
    return "SELECT " + ",\n       ".join(cols) + "\nFROM pop p\n" + "\n".join(joins)


ENDPOINT_ENRICHMENT_SQL = _FULL + _enrichment_sql()
