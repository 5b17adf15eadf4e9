"""Lookup tables for a fictional home services company, for generating data without any input."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.frames import literal_rows
from starmart.sources.tables import LOOKUP_SCHEMAS

_ZONES = ("Centre", "East", "Harbour", "Hills", "Islands", "North", "South", "West")
# Service name, minimum and maximum duration in minutes, and compatible supply categories.
_SERVICES = (
    ("Boiler check", 30, 60, ["Spare parts", "Tools"]),
    ("Deep cleaning", 120, 300, ["Detergents", "Tools"]),
    ("Garden care", 60, 150, ["Plants, soil and seed", "Tools"]),
    ("Window cleaning", 20, 90, ["Detergents"]),
)
_PREFIXES = {
    "Detergents": ("Bright", "Clearwater"),
    "Plants, soil and seed": ("Greenhouse", "Nursery"),
    "Spare parts": ("Depot", "Valves & Pipes"),
    "Tools": ("Depot", "Hardware"),
}
_SURNAMES = (
    "Abara",
    "Berg",
    "Costa",
    "D'Alò",
    "Eriksen",
    "Fontaine",
    "García",
    "Horvat",
    "Ito",
)
_LEGAL_FORMS = ("& Partners", "Co-op", "Ltd")

_ROWS = {
    "service_zones": [(zone,) for zone in _ZONES],
    "service_types": _SERVICES,
    "name_words": [
        *(
            (word, "prefix", category)
            for category, words in _PREFIXES.items()
            for word in words
        ),
        *((word, "surname", None) for word in _SURNAMES),
        *((word, "legal_form", None) for word in _LEGAL_FORMS),
    ],
}


@dataclass(frozen=True)
class ExampleLookups:
    """Provides example ``service_zones``, ``service_types`` and ``name_words`` tables."""

    spark: SparkSession

    def __contains__(self, name: str) -> bool:
        return name in _ROWS

    def table(self, name: str) -> DataFrame:
        return literal_rows(self.spark, _ROWS[name], LOOKUP_SCHEMAS[name])
