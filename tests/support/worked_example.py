"""Two small synthetic exports for tests with hand-computed expected results."""

from __future__ import annotations

from datetime import UTC, datetime

from meterlink.datasets import CONNECTIONS, SOLAR_UNITS, STORAGE_UNITS
from meterlink.sinks.ledger import Run
from tests.support.exports import archive, export_url, make_shard

FIRST_RUN = Run("20240101_060000_aaaaaa", datetime(2024, 1, 1, 6, tzinfo=UTC))
SECOND_RUN = Run("20240201_060000_bbbbbb", datetime(2024, 2, 1, 6, tzinfo=UTC))

CUSTOMER_CODES = ["M1", "M1", "M2", "M3", "M4", "M9", "", "m1", " M1", None]


def make_unit_row(unit_id: str, sel: str, power: str, name: str | None = None) -> tuple:
    return (unit_id, sel, None, None, None, None, power, None, None, None, name)


JANUARY_MEMBERS = {
    "Netzanschlusspunkte_2.xml": make_shard(
        CONNECTIONS,
        ("SAN1", "SEL1", "M1"),
        ("SAN2", "SEL2", "M2"),
        ("SAN3", "SEL2", "M2"),
        ("SAN4", "SEL3", "M3"),
        ("SAN5", None, "M4"),
        ("SAN6", "SEL4", None),
        ("SAN7", "SEL1", "M5"),
        (" ", "SEL9", "M9"),
    ),
    "Netzanschlusspunkte_10.xml": make_shard(CONNECTIONS, ("SAN1", "SEL9", "M1")),
    "EinheitenSolar_1.xml": make_shard(
        SOLAR_UNITS,
        make_unit_row("SEE1", "SEL1", "9.6", "Dach"),
        make_unit_row("SEE2", "SEL1", "0.3", "Dach"),
        make_unit_row("SEE3", "SEL2", "5.5"),
        make_unit_row("SEE4", "SEL2", "7,2", "Garage"),
        make_unit_row("SEE5", "SEL4", "3", "Scheune"),
    ),
    "EinheitenStromSpeicher_1.xml": make_shard(
        STORAGE_UNITS, make_unit_row("SEE6", "SEL1", "2.5", "Keller")
    ),
}
FEBRUARY_MEMBERS = {
    "Netzanschlusspunkte_1.xml": make_shard(
        CONNECTIONS,
        ("SAN1", "SEL1", "M1"),
        ("SAN4", "SEL1", "M3"),
        ("SAN7", "SEL1", None),
        ("SAN8", "SEL4", "M9"),
    ),
}

JANUARY = (export_url("20240101"), archive(JANUARY_MEMBERS))
FEBRUARY = (export_url("20240201"), archive(FEBRUARY_MEMBERS))
