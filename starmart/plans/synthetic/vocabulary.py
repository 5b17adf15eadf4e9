"""Word lists used to generate synthetic data."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from starmart.operators.frames import collect_lookup
from starmart.sources.tables import Tables


@dataclass(frozen=True)
class Vocabulary:
    """The values sampled when generating dimension tables.

    Attributes:
        prefixes: Supplier name prefixes, keyed by supply category.
    """

    zones: Sequence[str]
    services: Sequence[str]
    prefixes: Mapping[str, Sequence[str]]
    surnames: Sequence[str]
    legal_forms: Sequence[str]

    @classmethod
    def from_lookups(cls, lookups: Tables) -> "Vocabulary":
        """Read the lookup tables, sorting values so that sampling does not depend on row order."""
        zones, services, name_words = (
            collect_lookup(lookups.table(name))
            for name in ("service_zones", "service_types", "name_words")
        )
        words_by_kind = defaultdict(list)
        prefixes = defaultdict(list)
        for row in sorted(name_words, key=lambda row: row.word):
            if row.kind == "prefix":
                prefixes[row.supply_category].append(row.word)
            else:
                words_by_kind[row.kind].append(row.word)
        prefixes.pop(None, None)
        return cls(
            zones=sorted(row.zone for row in zones),
            services=sorted(row.service_category for row in services),
            prefixes=dict(sorted(prefixes.items())),
            surnames=words_by_kind["surname"],
            legal_forms=words_by_kind["legal_form"],
        )
