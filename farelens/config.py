"""Settings from a JSON configuration document.

Reads the configuration layout used by earlier pandas versions of this report
(``Ancillary revenue per passenger``, ``Extra seats``, ``Filters at beginning``,
``Filters at end``, ``Metro areas``, ``Passenger flow validation``, ``ULCCs`` and
``Distance bucket size``) into :class:`~farelens.settings.Settings` plus the two
lookup DataFrames, so an existing configuration file keeps working.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from farelens.settings import FlowTolerance, PruningFloors, ReportFloors, Settings

DEFAULT_KEY = "Default"


def load_config(path: str) -> dict:
    with open(path) as f:
        return json.load(f)


def settings_from_config(config: Mapping) -> Settings:
    """Scalar settings; a missing floor is 0 (no filtering), as in the original layout."""
    begin = config["Filters at beginning"]
    end = config.get("Filters at end", {})
    flow = config["Passenger flow validation"]
    return Settings(
        invalid_carriers=tuple(begin["Invalid carriers"]),
        default_ancillary_fee=float(config["Ancillary revenue per passenger"][DEFAULT_KEY]),
        default_extra_seats=float(config["Extra seats"][DEFAULT_KEY]),
        distance_band=float(config["Distance bucket size"]),
        pruning=PruningFloors(
            row_pax_day=float(begin.get("Market carrier pax/day", 0)),
            market_pax_day=float(begin.get("Market pax/day", 0)),
            metro_pax_day=float(begin.get("Metro pax/day", 0)),
            market_share=float(begin.get("Market share", 0)),
            metro_share=float(begin.get("Metro share", 0)),
            exempt_pax_day=float(begin["Do not filter if"].get("Market carrier pax/day", 10000)),
        ),
        report=ReportFloors(
            metro_share=float(end.get("Metro market share", 0)),
            row_pax_day=float(end.get("Market carrier pax/day", 0)),
            metro_pax_day=float(end.get("Metro pax/day", 0)),
        ),
        flow=FlowTolerance(quantity=float(flow["Quantity different"]), percent=float(flow["Percent different"])),
    )


def carrier_profiles_from_config(spark: SparkSession, config: Mapping) -> DataFrame:
    """``carrier, ancillary_fee, extra_seats, is_ulcc`` for every carrier the document names."""
    fees = {k: v for k, v in config["Ancillary revenue per passenger"].items() if k != DEFAULT_KEY}
    seats = {k: v for k, v in config["Extra seats"].items() if k != DEFAULT_KEY}
    ulccs = set(config.get("ULCCs", []))
    carriers = sorted(set(fees) | set(seats) | ulccs)
    rows = [
        (
            c,
            float(fees[c]) if c in fees else None,
            float(seats[c]) if c in seats else None,
            c in ulccs,
        )
        for c in carriers
    ]
    return spark.createDataFrame(rows, "carrier STRING, ancillary_fee DOUBLE, extra_seats DOUBLE, is_ulcc BOOLEAN")


def metro_areas_from_config(spark: SparkSession, config: Mapping) -> DataFrame:
    """``metro, airport, listed_order`` in document order (a later listing of an airport wins)."""
    rows = []
    for metro, airports in config["Metro areas"].items():
        for airport in airports:
            rows.append((metro, airport, len(rows) + 1))
    return spark.createDataFrame(rows, "metro STRING, airport STRING, listed_order INT")
