"""The competition report: floors, the two-population blend, labels and order.

Volumes, shares and fares of a report row come from the full population; yields and
premiums from the pruned population, so that thin traffic does not distort the
benchmarks.  A row missing from the pruned population (or failing the report floors
there) shows those values empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.functions import materialize, with_global_position
from farelens.operators.prepare import KEY
from farelens.settings import DEFAULT_SETTINGS, Settings

FULL = "full"
PRUNED = "pruned"

# The 52 report columns in order: (label, enriched column, population it comes from).
REPORT_COLUMNS: tuple[tuple[str, str, str], ...] = (
    ("Origin metro", "origin_metro", FULL),
    ("Destination metro", "dest_metro", FULL),
    ("Origin", "origin", FULL),
    ("Destination", "dest", FULL),
    ("Carrier", "carrier", FULL),
    ("Carrier pax/day", "pax_day", FULL),
    ("Market pax/day", "market_pax_day", FULL),
    ("Carrier market share", "market_share", FULL),
    ("Carrier metro pax/day", "carrier_metro_pax_day", FULL),
    ("Metro pax/day", "metro_pax_day", FULL),
    ("Carrier metro share", "metro_share", FULL),
    ("Carrier fare/pax", "fare_pax", FULL),
    ("Carrier total fare/pax", "total_fare_pax", FULL),
    ("Market total fare/pax", "market_total_fare_pax", FULL),
    ("Carrier market total fare premium", "market_total_fare_premium", PRUNED),
    ("Carrier market total flight premium", "market_total_flight_premium", PRUNED),
    ("Metro total fare/pax", "metro_total_fare_pax", FULL),
    ("Carrier metro total fare premium", "metro_total_fare_premium", PRUNED),
    ("Carrier metro total flight premium", "metro_total_flight_premium", PRUNED),
    ("Carrier total yield", "total_yield", PRUNED),
    ("Market total yield", "market_total_yield", PRUNED),
    ("Carrier metro total yield", "carrier_metro_total_yield", PRUNED),
    ("Metro total yield", "metro_total_yield", PRUNED),
    ("Origin pax/day", "origin_pax_day", FULL),
    ("Origin metro pax/day", "origin_metro_pax_day", FULL),
    ("Carrier Origin pax/day", "origin_carrier_pax_day", FULL),
    ("Carrier origin market share", "origin_share", FULL),
    ("Carrier origin metro share", "origin_metro_share", FULL),
    ("Carrier Origin total yield premium", "origin_total_yield_premium", PRUNED),
    ("Carrier Origin total flight yield premium", "origin_flight_yield_premium", PRUNED),
    ("Carrier Origin exc. ULCC total yield premium", "origin_ex_ulcc_total_yield_premium", PRUNED),
    ("Carrier Origin exc. ULCC total flight yield premium", "origin_ex_ulcc_flight_yield_premium", PRUNED),
    ("Carrier Origin metro total yield premium", "origin_metro_total_yield_premium", PRUNED),
    ("Carrier Origin metro total flight yield premium", "origin_metro_flight_yield_premium", PRUNED),
    ("Carrier Origin metro exc. ULCC total yield premium", "origin_metro_ex_ulcc_total_yield_premium", PRUNED),
    (
        "Carrier Origin metro exc. ULCC total flight yield premium",
        "origin_metro_ex_ulcc_flight_yield_premium",
        PRUNED,
    ),
    ("Origin metro total yield", "origin_metro_total_yield", PRUNED),
    ("Dest metro total yield", "dest_metro_total_yield", PRUNED),
    ("Nonstop miles", "nonstop_miles", FULL),
    ("Yield miles (1000)", "yield_miles", FULL),
    ("Distance bucket", "distance_bucket", FULL),
    ("Distance bucket total yield", "bucket_total_yield", PRUNED),
    ("Distance total yield premium", "distance_total_yield_premium", PRUNED),
    ("Distance total flight yield premium", "distance_flight_yield_premium", PRUNED),
    ("Market's distance total yield premium", "market_distance_total_yield_premium", PRUNED),
    ("Carrier origin distance total flight yield premium", "origin_distance_premium", PRUNED),
    ("Carrier origin average yield premium", "origin_average_premium", PRUNED),
    ("Metro distance bucket", "metro_distance_bucket", FULL),
    ("Metro distance bucket total yield", "metro_bucket_total_yield", PRUNED),
    ("Metro distance total yield premium", "metro_distance_total_yield_premium", PRUNED),
    ("Metro distance total flight yield premium", "metro_distance_flight_yield_premium", PRUNED),
    ("Metro's distance total yield premium", "metros_distance_total_yield_premium", PRUNED),
)

REPORT_ORDER = ("origin_metro", "dest_metro", "carrier", "origin", "dest", "nonstop_miles")
# Endpoint kinds the report reads; the dest-airport values are never reported.
REPORT_ENDPOINT_KINDS = ("origin", "origin_metro", "dest_metro")


def report_floor_condition(settings: Settings = DEFAULT_SETTINGS) -> Column:
    floors = settings.report
    return (
        (F.col("metro_share") >= F.lit(floors.metro_share_fraction))
        & (F.col("pax_day") >= F.lit(floors.row_pax_day))
        & (F.col("metro_pax_day") >= F.lit(floors.metro_pax_day))
    )


def report_thresholds(enriched: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Rows qualifying for the report; every metric must already be computed on ``enriched``."""
    return enriched.where(report_floor_condition(settings))


def blend(full_rows: DataFrame, pruned_rows: DataFrame) -> DataFrame:
    """Full-population values joined with pruned-population yields and premiums on the full key.

    Both inputs are enriched and report-floored; rows absent from ``pruned_rows`` get
    NULL pruned values.
    """
    full_cols = [c for _, c, pop in REPORT_COLUMNS if pop == FULL and c not in KEY]
    pruned_cols = [c for _, c, pop in REPORT_COLUMNS if pop == PRUNED]
    left = full_rows.select(*KEY, *full_cols)
    right = pruned_rows.select(*KEY, *pruned_cols)
    return left.join(right, on=list(KEY), how="left")


def labelled(blended: DataFrame) -> DataFrame:
    """The 52 report columns under their labels."""
    return blended.select(*[F.col(c).alias(label) for label, c, _ in REPORT_COLUMNS])


def in_report_order(rows: DataFrame) -> DataFrame:
    """Rows sorted across all partitions, written first so that sampling for the sort does not repeat the joins."""
    return materialize(rows).orderBy(*[F.col(c).asc() for c in REPORT_ORDER])


def with_report_position(rows: DataFrame) -> DataFrame:
    """Number report rows 1..n by metro pair, carrier, airports and distance (binary text order)."""
    return with_global_position(rows, [F.col(c).asc() for c in REPORT_ORDER], name="report_position")


def report_order(rows: DataFrame) -> DataFrame:
    return with_report_position(rows.select(*REPORT_ORDER)).select(
        "report_position", "origin_metro", "dest_metro", "origin", "dest", "carrier", "nonstop_miles"
    )


def report_row_set(full_rows: DataFrame, pruned_population: DataFrame, pruned_rows: DataFrame) -> DataFrame:
    """Which report rows carry pruned-population values.

    ``full_rows``: the report rows; ``pruned_population``: the pruned rows;
    ``pruned_rows``: the pruned rows passing the report floors over the pruned population.
    """
    in_pruned = pruned_population.select(*KEY).withColumn("in_pruned", F.lit(True))
    has_values = pruned_rows.select(*KEY).withColumn("has_pruned_values", F.lit(True))
    return (
        full_rows.select(*KEY)
        .join(in_pruned, on=list(KEY), how="left")
        .join(has_values, on=list(KEY), how="left")
        .select(
            *KEY,
            F.coalesce(F.col("in_pruned"), F.lit(False)).alias("in_pruned"),
            F.coalesce(F.col("has_pruned_values"), F.lit(False)).alias("has_pruned_values"),
        )
    )


# The metrics of an enriched row, in output order: base-table values, row fares and
# yields, market, carrier-in-metro-pair and metro-pair metrics, distance bands with
# their benchmarks and premiums, and the carrier-at-origin band premiums.
ENRICHMENT_METRICS = (
    "passengers", "market_fare", "pax_day", "adj_pax_day", "revenue_day", "total_revenue_day",
    "fare_pax", "total_fare_pax", "adj_fare_pax", "yield", "total_yield", "adj_total_yield",
    "market_pax_day", "market_adj_pax_day", "market_fare_pax", "market_total_fare_pax",
    "market_adj_fare_pax", "market_yield", "market_total_yield", "market_adj_total_yield",
    "market_share", "market_fare_premium", "market_total_fare_premium", "market_total_flight_premium",
    "carrier_metro_pax_day", "carrier_metro_adj_pax_day", "carrier_metro_yield",
    "carrier_metro_total_yield", "carrier_metro_adj_total_yield",
    "metro_pax_day", "metro_adj_pax_day", "metro_fare_pax", "metro_total_fare_pax", "metro_adj_fare_pax",
    "metro_distance", "metro_yield", "metro_total_yield", "metro_adj_total_yield",
    "metro_share", "metro_fare_premium", "metro_total_fare_premium", "metro_total_flight_premium",
    "distance_bucket", "bucket_yield", "bucket_total_yield", "bucket_adj_total_yield",
    "metro_distance_bucket", "metro_bucket_yield", "metro_bucket_total_yield", "metro_bucket_adj_total_yield",
    "distance_yield_premium", "distance_total_yield_premium", "distance_flight_yield_premium",
    "market_distance_yield_premium", "market_distance_total_yield_premium",
    "market_distance_flight_yield_premium",
    "metro_distance_yield_premium", "metro_distance_total_yield_premium", "metro_distance_flight_yield_premium",
    "metros_distance_yield_premium", "metros_distance_total_yield_premium",
    "metros_distance_flight_yield_premium",
    "origin_bucket_flight_yield", "origin_distance_premium", "origin_average_premium", "yield_miles",
)


def enrichment_columns() -> list[str]:
    """Output columns of a population enrichment: the row key, its metros, every metric,
    then the endpoint values of each kind (origin, dest, origin metro, dest metro)."""
    from farelens.operators.endpoints import ENDPOINT_KINDS, attached_names

    attached = [n for k in ENDPOINT_KINDS for n in attached_names(k).values()]
    return [*KEY, "origin_metro", "dest_metro", *ENRICHMENT_METRICS, *attached]


# Reference SQL (DuckDB): both populations enriched side by side.  The pruned
# population's CTEs are the full population's, renamed with ``p_`` and reading the
# pruned rows.
def _reference_sql():
    from farelens.functions.sqltext import retarget
    from farelens.operators.distance import DISTANCE_CTE_NAMES, DISTANCE_CTES
    from farelens.operators.endpoints import ENDPOINT_CTE_NAMES, ENDPOINT_CTES
    from farelens.operators.markets import MARKET_CTE_NAMES, POP_MARKET_CTES
    from farelens.operators.prepare import BASE_CTES
    from farelens.operators.pruning import PRUNING_CTES
    from farelens.operators.quality import FLOW_CTES

    metric_names = MARKET_CTE_NAMES + DISTANCE_CTE_NAMES + ENDPOINT_CTE_NAMES
    full_metrics = POP_MARKET_CTES + "," + DISTANCE_CTES + "," + ENDPOINT_CTES
    pruned_metrics = retarget(full_metrics, metric_names, "p_", {"pop": "pruned"})
    rows = """
full_rows AS (
    SELECT f.*,
           eo.endpoint_pax_day AS origin_pax_day, eo.pax_day AS origin_carrier_pax_day,
           eo.endpoint_share AS origin_share,
           eo.total_yield_premium AS origin_total_yield_premium,
           eo.flight_yield_premium AS origin_flight_yield_premium,
           eo.ex_ulcc_total_yield_premium AS origin_ex_ulcc_total_yield_premium,
           eo.ex_ulcc_flight_yield_premium AS origin_ex_ulcc_flight_yield_premium,
           eom.endpoint_pax_day AS origin_metro_pax_day, eom.endpoint_share AS origin_metro_share,
           eom.total_yield_premium AS origin_metro_total_yield_premium,
           eom.flight_yield_premium AS origin_metro_flight_yield_premium,
           eom.ex_ulcc_total_yield_premium AS origin_metro_ex_ulcc_total_yield_premium,
           eom.ex_ulcc_flight_yield_premium AS origin_metro_ex_ulcc_flight_yield_premium,
           eom.endpoint_total_yield AS origin_metro_total_yield,
           edm.endpoint_total_yield AS dest_metro_total_yield
    FROM dfinal f
    JOIN ep eo ON eo.endpoint_kind = 'origin' AND eo.endpoint = f.origin AND eo.carrier = f.carrier
    JOIN ep eom ON eom.endpoint_kind = 'origin_metro' AND eom.endpoint = f.origin_metro AND eom.carrier = f.carrier
    JOIN ep edm ON edm.endpoint_kind = 'dest_metro' AND edm.endpoint = f.dest_metro AND edm.carrier = f.carrier
    WHERE f.metro_share >= 0.01 AND f.pax_day >= 1 AND f.metro_pax_day >= 10
)"""
    pruned_rows = retarget(rows, ("full_rows", "dfinal", "ep"), "", {"full_rows": "pruned_rows",
                                                                      "dfinal": "p_dfinal", "ep": "p_ep"})
    flow = retarget(FLOW_CTES.replace("WITH valid", "valid", 1), ("valid",), "flow_", {})
    ctes = (
        BASE_CTES + ",\npop AS (SELECT * FROM base),\n" + PRUNING_CTES + ",\n" + full_metrics + ",\n"
        + pruned_metrics + "," + rows + "," + pruned_rows + ",\n" + flow.strip() + "\n"
    )
    key = "f.origin, f.dest, f.carrier, f.nonstop_miles"
    full_cols = [c for _, c, pop in REPORT_COLUMNS if pop == FULL and c not in KEY]
    pruned_cols = [c for _, c, pop in REPORT_COLUMNS if pop == PRUNED]
    blend_select = ", ".join([key] + [f"f.{c}" for c in full_cols] + [f"p.{c}" for c in pruned_cols])
    blended = (
        ",\nblended AS (SELECT " + blend_select + " FROM full_rows f LEFT JOIN pruned_rows p"
        " ON f.origin = p.origin AND f.dest = p.dest AND f.carrier = p.carrier"
        " AND f.nonstop_miles = p.nonstop_miles)\n"
    )
    ctes = ctes.rstrip() + blended
    order = "origin_metro, dest_metro, carrier, origin, dest, nonstop_miles"
    from farelens.operators.endpoints import ENDPOINT_KINDS, attached_names

    def enrichment(dfinal: str, ep: str) -> str:
        cols = [f"f.{c}" for c in (*KEY, "origin_metro", "dest_metro", *ENRICHMENT_METRICS)]
        joins = []
        for i, kind in enumerate(ENDPOINT_KINDS):
            a = f"e{i}"
            cols += [f"{a}.{src} AS {dst}" for src, dst in attached_names(kind).items()]
            joins.append(
                f"LEFT JOIN {ep} {a} ON {a}.endpoint_kind = '{kind}' AND {a}.endpoint = f.{kind} "
                f"AND {a}.carrier = f.carrier"
            )
        return (
            ctes + "SELECT " + ",\n       ".join(cols) + f"\nFROM {dfinal} f\n" + "\n".join(joins)
            + "\nWHERE f.metro_share >= 0.01 AND f.pax_day >= 1 AND f.metro_pax_day >= 10"
        )

    labels = ", ".join(f'{c} AS "{label}"' for label, c, _ in REPORT_COLUMNS)
    return {
        "full_population_enrichment": enrichment("dfinal", "ep"),
        "pruned_population_enrichment": enrichment("p_dfinal", "p_ep"),
        "two_population_blend": ctes + "SELECT * FROM blended",
        "report_columns": ctes + f"SELECT {labels} FROM blended",
        "market_report": ctes
        + f"SELECT {labels} FROM blended ORDER BY {order}",
        "report_thresholds": ctes
        + "SELECT origin, dest, carrier, nonstop_miles, metro_share, pax_day, metro_pax_day FROM full_rows",
        "report_order": ctes
        + f"SELECT CAST(row_number() OVER (ORDER BY {order}) AS BIGINT) AS report_position, "
        "origin_metro, dest_metro, origin, dest, carrier, nonstop_miles FROM full_rows",
        "report_row_set": ctes
        + """SELECT f.origin, f.dest, f.carrier, f.nonstop_miles,
       pr.origin IS NOT NULL AS in_pruned, prr.origin IS NOT NULL AS has_pruned_values
FROM full_rows f
LEFT JOIN pruned pr ON f.origin = pr.origin AND f.dest = pr.dest AND f.carrier = pr.carrier
     AND f.nonstop_miles = pr.nonstop_miles
LEFT JOIN pruned_rows prr ON f.origin = prr.origin AND f.dest = prr.dest AND f.carrier = prr.carrier
     AND f.nonstop_miles = prr.nonstop_miles""",
        "pruned_market_premiums": ctes
        + "SELECT origin, dest, carrier, nonstop_miles, total_yield, market_total_yield, market_share, "
        "market_total_fare_premium, market_total_flight_premium FROM p_mm",
        "pruned_metro_premiums": ctes
        + """SELECT m.origin, m.dest, m.carrier, m.nonstop_miles, m.carrier_metro_total_yield, m.metro_total_yield,
       m.metro_total_fare_premium, m.metro_total_flight_premium,
       a.endpoint_total_yield AS origin_metro_total_yield, b.endpoint_total_yield AS dest_metro_total_yield
FROM p_mm m
JOIN p_ep a ON a.endpoint_kind = 'origin_metro' AND a.endpoint = m.origin_metro AND a.carrier = m.carrier
JOIN p_ep b ON b.endpoint_kind = 'dest_metro' AND b.endpoint = m.dest_metro AND b.carrier = m.carrier""",
        "pruned_origin_premiums": ctes
        + """SELECT m.origin, m.dest, m.carrier, m.nonstop_miles,
       a.total_yield_premium AS origin_total_yield_premium, a.flight_yield_premium AS origin_flight_yield_premium,
       a.ex_ulcc_total_yield_premium AS origin_ex_ulcc_total_yield_premium,
       a.ex_ulcc_flight_yield_premium AS origin_ex_ulcc_flight_yield_premium,
       b.total_yield_premium AS origin_metro_total_yield_premium,
       b.flight_yield_premium AS origin_metro_flight_yield_premium,
       b.ex_ulcc_total_yield_premium AS origin_metro_ex_ulcc_total_yield_premium,
       b.ex_ulcc_flight_yield_premium AS origin_metro_ex_ulcc_flight_yield_premium
FROM pruned m
JOIN p_ep a ON a.endpoint_kind = 'origin' AND a.endpoint = m.origin AND a.carrier = m.carrier
JOIN p_ep b ON b.endpoint_kind = 'origin_metro' AND b.endpoint = m.origin_metro AND b.carrier = m.carrier""",
        "pruned_distance_premiums": ctes
        + "SELECT origin, dest, carrier, nonstop_miles, bucket_total_yield, distance_total_yield_premium, "
        "distance_flight_yield_premium, market_distance_total_yield_premium, origin_distance_premium, "
        "origin_average_premium, metro_bucket_total_yield, metro_distance_total_yield_premium, "
        "metro_distance_flight_yield_premium, metros_distance_total_yield_premium FROM p_dfinal",
        "run_population_counts": ctes
        + """SELECT
    (SELECT count(*) FROM market_tickets) AS tickets,
    (SELECT count(*) FROM market_tickets WHERE ticket_carrier IN ('--', '99')) AS invalid_carrier_rows,
    (SELECT count(*) FROM valid WHERE origin IS NULL OR dest IS NULL OR nonstop_miles IS NULL) AS null_key_rows,
    (SELECT analysis_days FROM analysis) AS analysis_days,
    (SELECT count(*) FROM base) AS base_rows,
    (SELECT count(*) FROM (SELECT DISTINCT origin, dest FROM base)) AS markets,
    (SELECT count(*) FROM r0) AS after_row_floor,
    (SELECT CAST(max(round) AS INTEGER) FROM trace) AS pruning_rounds,
    (SELECT count(*) FROM pruned) AS pruned_rows,
    (SELECT count(*) FROM full_rows) AS report_rows,
    (SELECT count(*) FROM full_rows f JOIN pruned_rows p ON f.origin = p.origin AND f.dest = p.dest
        AND f.carrier = p.carrier AND f.nonstop_miles = p.nonstop_miles) AS report_rows_pruned,
    (SELECT count(*) FROM fflagged) AS flow_pairs,
    (SELECT count(*) FROM fflagged WHERE flagged) AS flagged_flow_pairs""",
    }


REFERENCE_SQL = _reference_sql()
FULL_POPULATION_ENRICHMENT_SQL = REFERENCE_SQL["full_population_enrichment"]
PRUNED_POPULATION_ENRICHMENT_SQL = REFERENCE_SQL["pruned_population_enrichment"]
TWO_POPULATION_BLEND_SQL = REFERENCE_SQL["two_population_blend"]
REPORT_COLUMNS_SQL = REFERENCE_SQL["report_columns"]
MARKET_REPORT_SQL = REFERENCE_SQL["market_report"]
REPORT_THRESHOLDS_SQL = REFERENCE_SQL["report_thresholds"]
REPORT_ORDER_SQL = REFERENCE_SQL["report_order"]
REPORT_ROW_SET_SQL = REFERENCE_SQL["report_row_set"]
PRUNED_MARKET_PREMIUMS_SQL = REFERENCE_SQL["pruned_market_premiums"]
PRUNED_METRO_PREMIUMS_SQL = REFERENCE_SQL["pruned_metro_premiums"]
PRUNED_ORIGIN_PREMIUMS_SQL = REFERENCE_SQL["pruned_origin_premiums"]
PRUNED_DISTANCE_PREMIUMS_SQL = REFERENCE_SQL["pruned_distance_premiums"]
RUN_POPULATION_COUNTS_SQL = REFERENCE_SQL["run_population_counts"]
