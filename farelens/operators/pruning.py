"""Thin-traffic pruning: remove rows below volume and share floors until nothing changes.

After a one-time row floor, each round applies three steps, each on the rows left by
the step before: the market volume floor, the metro-pair volume floor, then the
share test (market share and the carrier's metro-pair share, both from one
snapshot, or a strict exemption for big rows).  Rounds repeat until one removes
nothing; removed rows never return.

Every base row gets ``dropped_round`` and ``dropped_by`` columns, so the outcome of
each row and the per-round counts come for free; rows that fall are set aside, and
each round works on the survivors only.  All windows sit inside one metro pair
(markets nest in pairs), so each round shuffles its surviving rows once, by pair,
and every window of the round shares that partitioning.  Each round is written to the checkpoint folder, which keeps the plan short however many
rounds run and lets a lost executor resume from the last round; the only data
reaching the driver is one row count per round.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelens.functions import materialize, ratio
from farelens.operators.markets import PAIR, by_pair
from farelens.operators.prepare import BASE_CTES, KEY
from farelens.settings import DEFAULT_SETTINGS, PruningFloors, Settings



def _w_market() -> Window:
    return Window.partitionBy(*PAIR, "origin", "dest")


def _w_pair() -> Window:
    return Window.partitionBy(*PAIR)


def _w_pair_carrier() -> Window:
    return Window.partitionBy(*PAIR, "carrier")


def _sum_where(cond: Column, w: Window) -> Column:
    """Whole passengers of the rows that meet ``cond``, so that a total has no rounding."""
    return F.coalesce(F.sum(F.when(cond, F.col("estimated_pax"))).over(w), F.lit(0))


def _daily(passengers: Column) -> Column:
    return ratio(passengers, F.col("analysis_days"))


def _share_test(market_total: Column, carrier_pair: Column, pair_total: Column, floors: PruningFloors) -> Column:
    shares_ok = (ratio(F.col("estimated_pax"), market_total) >= F.lit(floors.market_share)) & (
        ratio(carrier_pair, pair_total) >= F.lit(floors.metro_share)
    )
    return F.coalesce(shares_ok, F.lit(False)) | (F.col("pax_day") > F.lit(floors.exempt_pax_day))


def _apply_round(state: DataFrame, round_no: int, floors: PruningFloors) -> DataFrame:
    alive = F.col("dropped_round").isNull()
    df = state.withColumn("__k1", alive & (_daily(_sum_where(alive, _w_market())) >= F.lit(floors.market_pax_day)))
    df = df.withColumn(
        "__k2", F.col("__k1") & (_daily(_sum_where(F.col("__k1"), _w_pair())) >= F.lit(floors.metro_pax_day))
    )
    k2 = F.col("__k2")
    df = df.withColumn(
        "__k3",
        k2
        & _share_test(_sum_where(k2, _w_market()), _sum_where(k2, _w_pair_carrier()), _sum_where(k2, _w_pair()), floors),
    )
    step = (
        F.when(~F.col("__k1"), F.lit("market_floor"))
        .when(~F.col("__k2"), F.lit("metro_floor"))
        .otherwise(F.lit("share_floor"))
    )
    removed = alive & ~F.col("__k3")
    return df.withColumns(
        {
            "dropped_round": F.when(removed, F.lit(round_no)).otherwise(F.col("dropped_round")),
            "dropped_by": F.when(removed, step).otherwise(F.col("dropped_by")),
        }
    ).drop("__k1", "__k2", "__k3")


@dataclass(frozen=True)
class PruningRun:
    """Outcome of one pruning run.

    ``state`` holds every input row with ``dropped_round`` (0 = row floor) and
    ``dropped_by``, both NULL for kept rows.  ``kept`` holds the surviving rows alone,
    still partitioned by metro pair.  ``trace`` lists ``(round, rows, removed)`` from
    round 0 (the row floor) to the first round removing nothing.
    """

    state: DataFrame
    kept: DataFrame
    trace: tuple[tuple[int, int, int], ...]

    @property
    def rounds(self) -> int:
        return len(self.trace) - 1

    @property
    def pruned(self) -> DataFrame:
        return self.kept.drop("dropped_round", "dropped_by")


def run_pruning(population: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> PruningRun:
    """Prune a population to its fixpoint (see the module docstring).

    Each round reads and writes only the rows still alive; rows are set aside in the
    round they fall, so the work per round shrinks with the population.
    """
    floors = settings.pruning
    below = F.col("pax_day") < F.lit(floors.row_pax_day)
    state = population.withColumns(
        {
            "dropped_round": F.when(below, F.lit(0)).cast("int"),
            "dropped_by": F.when(below, F.lit("row_floor")),
        }
    )
    state = materialize(state)
    dropped = F.col("dropped_round").isNotNull()
    counts = state.agg(F.count("*").alias("total"), F.count_if(~dropped).alias("rows")).first()
    total, rows = int(counts["total"]), int(counts["rows"])
    trace = [(0, rows, total - rows)]
    settled = [state.where(dropped)]
    alive = state.where(~dropped)
    round_no = 0
    while True:
        round_no += 1
        marked = materialize(_apply_round(by_pair(alive), round_no, floors))
        removed = marked.where(dropped).count()
        rows -= removed
        trace.append((round_no, rows, removed))
        alive = marked.where(~dropped)
        if removed == 0:
            break
        settled.append(marked.where(dropped))
    outcome = settled[0]
    for part in settled[1:] + [alive]:
        outcome = outcome.unionByName(part)
    return PruningRun(state=outcome, kept=alive, trace=tuple(trace))


def prune_to_fixpoint(population: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    return run_pruning(population, settings).pruned


def pruning_outcomes(run: PruningRun) -> DataFrame:
    return run.state.select(
        *KEY,
        "pax_day",
        F.col("dropped_round").isNull().alias("kept"),
        F.col("dropped_round").cast("int").alias("dropped_round"),
        F.col("dropped_by"),
    )


def pruning_rounds_trace(spark: SparkSession, run: PruningRun) -> DataFrame:
    return spark.createDataFrame(list(run.trace), "round INT, rows BIGINT, removed BIGINT")


def row_volume_floor(population: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Rows carrying at least the row floor of passengers a day (tested once, per row)."""
    return population.where(F.col("pax_day") >= F.lit(settings.pruning.row_pax_day))


def market_volume_floor(rows: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Rows of markets whose total over ``rows`` reaches the market floor."""
    df = by_pair(rows).withColumn("market_pax_day", _daily(F.sum("estimated_pax").over(_w_market())))
    return df.where(F.col("market_pax_day") >= F.lit(settings.pruning.market_pax_day))


def metro_volume_floor(rows: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Rows of metro pairs whose total over ``rows`` reaches the metro floor."""
    df = by_pair(rows).withColumn("metro_pax_day", _daily(F.sum("estimated_pax").over(_w_pair())))
    return df.where(F.col("metro_pax_day") >= F.lit(settings.pruning.metro_pax_day))


def share_floor(rows: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Rows passing the share test over ``rows``, with both shares."""
    floors = settings.pruning
    df = by_pair(rows).withColumns(
        {
            "market_share": ratio(F.col("estimated_pax"), F.sum("estimated_pax").over(_w_market())),
            "metro_share": ratio(F.sum("estimated_pax").over(_w_pair_carrier()), F.sum("estimated_pax").over(_w_pair())),
        }
    )
    keep = F.coalesce(
        (F.col("market_share") >= F.lit(floors.market_share)) & (F.col("metro_share") >= F.lit(floors.metro_share)),
        F.lit(False),
    ) | (F.col("pax_day") > F.lit(floors.exempt_pax_day))
    return df.where(keep)


def first_round_steps(population: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> dict[str, DataFrame]:
    """The row floor and the three steps of the first round, each on the previous output."""
    rows = row_volume_floor(population, settings)
    market = market_volume_floor(rows, settings)
    metro = metro_volume_floor(market.drop("market_pax_day"), settings)
    shares = share_floor(metro.drop("metro_pax_day"), settings)
    return {
        "row_volume_floor": rows.select(*KEY, "pax_day"),
        "market_volume_floor": market.select(*KEY, "market_pax_day"),
        "metro_volume_floor": metro.select(*KEY, "metro_pax_day"),
        "share_floor": shares.select(*KEY, "market_share", "metro_share"),
    }


def _pruning_stage_ctes(rounds: int) -> str:
    """Reference SQL (DuckDB) for the pruning cascade, unrolled ``rounds`` times.

    Stage CTEs: ``r0`` after the row floor, then per round ``rKa`` (market floor),
    ``rKb`` (metro floor) and ``rK`` (share test).  Rounds after convergence change
    nothing, so enough unrolled rounds give the fixpoint.
    """
    parts = ["r0 AS (SELECT * FROM pop WHERE pax_day >= 1)"]
    for k in range(1, rounds + 1):
        prev = f"r{k - 1}"
        parts.append(
            f"r{k}a AS (SELECT * FROM {prev} "
            f"QUALIFY sum(estimated_pax) OVER (PARTITION BY origin, dest) >= analysis_days)"
        )
        parts.append(
            f"r{k}b AS (SELECT * FROM r{k}a "
            f"QUALIFY sum(estimated_pax) OVER (PARTITION BY origin_metro, dest_metro) >= analysis_days)"
        )
        parts.append(
            f"r{k} AS (SELECT * FROM r{k}b QUALIFY coalesce("
            f"100 * estimated_pax >= sum(estimated_pax) OVER (PARTITION BY origin, dest) AND "
            f"200 * sum(estimated_pax) OVER (PARTITION BY origin_metro, dest_metro, carrier) >= "
            f"sum(estimated_pax) OVER (PARTITION BY origin_metro, dest_metro), false) "
            f"OR pax_day > 30)"
        )
    return ",\n".join(parts)


def _pruning_reach_cte(rounds: int) -> str:
    key = "origin, dest, carrier, nonstop_miles"
    selects = [f"SELECT {key}, 0 AS s FROM r0"]
    for k in range(1, rounds + 1):
        selects.append(f"SELECT {key}, {3 * k - 2} AS s FROM r{k}a")
        selects.append(f"SELECT {key}, {3 * k - 1} AS s FROM r{k}b")
        selects.append(f"SELECT {key}, {3 * k} AS s FROM r{k}")
    return (
        "reach AS (SELECT " + key + ", max(s) AS s FROM (\n" + "\nUNION ALL ".join(selects)
        + f"\n) GROUP BY {key})"
    )


def _pruning_counts_cte(rounds: int) -> str:
    selects = [f"SELECT {k} AS round, count(*) AS rows FROM r{k}" for k in range(rounds + 1)]
    return "prune_counts AS (" + "\nUNION ALL ".join(selects) + ")"


PRUNING_SQL_ROUNDS = 12
PRUNING_LAST_STAGE = 3 * PRUNING_SQL_ROUNDS
PRUNING_CTES = (
    _pruning_stage_ctes(PRUNING_SQL_ROUNDS)
    + ",\n"
    + _pruning_reach_cte(PRUNING_SQL_ROUNDS)
    + ",\n"
    + _pruning_counts_cte(PRUNING_SQL_ROUNDS)
    + f""",
pruned AS (SELECT * FROM r{PRUNING_SQL_ROUNDS}),
outcomes AS (
    SELECT b.origin, b.dest, b.carrier, b.nonstop_miles, b.pax_day,
           coalesce(r.s, -1) = {PRUNING_LAST_STAGE} AS kept,
           CAST(CASE WHEN r.s IS NULL THEN 0 WHEN r.s = {PRUNING_LAST_STAGE} THEN NULL
                     ELSE (r.s + 3) // 3 END AS INTEGER) AS dropped_round,
           CASE WHEN r.s IS NULL THEN 'row_floor' WHEN r.s = {PRUNING_LAST_STAGE} THEN NULL
                WHEN r.s % 3 = 0 THEN 'market_floor' WHEN r.s % 3 = 1 THEN 'metro_floor'
                ELSE 'share_floor' END AS dropped_by
    FROM pop b LEFT JOIN reach r
      ON b.origin = r.origin AND b.dest = r.dest AND b.carrier = r.carrier
     AND b.nonstop_miles = r.nonstop_miles
),
trace_all AS (
    SELECT round, CAST(rows AS BIGINT) AS rows,
           CAST(coalesce(lag(rows) OVER (ORDER BY round), (SELECT count(*) FROM pop)) - rows AS BIGINT) AS removed
    FROM prune_counts
),
trace AS (
    SELECT CAST(round AS INTEGER) AS round, rows, removed FROM trace_all
    WHERE round <= (SELECT min(round) FROM trace_all WHERE round >= 1 AND removed = 0)
)"""
)


def _with_pruning(select: str) -> str:
    return BASE_CTES + ",\npop AS (SELECT * FROM base),\n" + PRUNING_CTES + "\n" + select


PRUNE_TO_FIXPOINT_SQL = _with_pruning(
    "SELECT origin, dest, carrier, nonstop_miles, passengers, market_fare, pax_day, adj_pax_day, "
    "revenue_day, total_revenue_day, origin_metro, dest_metro FROM pruned"
)
PRUNING_OUTCOMES_SQL = _with_pruning("SELECT * FROM outcomes")
PRUNING_ROUNDS_TRACE_SQL = _with_pruning("SELECT * FROM trace")
ROW_VOLUME_FLOOR_SQL = _with_pruning("SELECT origin, dest, carrier, nonstop_miles, pax_day FROM r0")
MARKET_VOLUME_FLOOR_SQL = _with_pruning(
    "SELECT origin, dest, carrier, nonstop_miles, "
    "sum(estimated_pax) OVER (PARTITION BY origin, dest) / analysis_days AS market_pax_day FROM r1a"
)
METRO_VOLUME_FLOOR_SQL = _with_pruning(
    "SELECT origin, dest, carrier, nonstop_miles, "
    "sum(estimated_pax) OVER (PARTITION BY origin_metro, dest_metro) / analysis_days AS metro_pax_day FROM r1b"
)
SHARE_FLOOR_SQL = _with_pruning(
    """SELECT origin, dest, carrier, nonstop_miles, market_share, metro_share FROM (
    SELECT *, estimated_pax / nullif(sum(estimated_pax) OVER (PARTITION BY origin, dest), 0) AS market_share,
           sum(estimated_pax) OVER (PARTITION BY origin_metro, dest_metro, carrier)
             / nullif(sum(estimated_pax) OVER (PARTITION BY origin_metro, dest_metro), 0) AS metro_share
    FROM r1b)
WHERE coalesce(market_share >= 0.01 AND metro_share >= 0.005, false) OR pax_day > 30"""
)
