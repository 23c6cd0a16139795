"""farelens: airline ticket-market analytics on Apache Spark.

From sampled ticket records it estimates daily passengers and revenue, adjusts them
for ancillary fees and seat density, groups airports into metro areas, checks that
traffic balances in both directions, prunes thin markets and reports each carrier's
share, fare, yield and premium against its market, metro area, airport and distance
band.  Every step is a DataFrame transformation; see ``farelens.plans`` for the jobs.
"""

from farelens.settings import DEFAULT_SETTINGS, FlowTolerance, PruningFloors, ReportFloors, Settings

__all__ = ["DEFAULT_SETTINGS", "FlowTolerance", "PruningFloors", "ReportFloors", "Settings"]
