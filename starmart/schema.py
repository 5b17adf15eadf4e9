"""The star schema: its tables, their constraints and the request statuses."""

from collections.abc import Mapping
from dataclasses import dataclass, field

COMPLETED = "completata"
CANCELLED = "annullata"
LATE = "in ritardo"
STATUSES = (COMPLETED, CANCELLED, LATE)

AMOUNT_TYPE = "decimal(18,2)"
REVENUE_TYPE = "decimal(28,2)"


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's schema and constraints.

    Attributes:
        name: The table's name in the warehouse.
        entity: The entity that each row represents.
        types: Spark SQL type by column. The first column is the primary key.
        defaults: Default string values for the optional columns, used only when an export omits
            the whole column. Empty cells stay null. All other columns are required.
        parents: The tables referenced by this table's foreign keys.
    """

    name: str
    entity: str
    types: Mapping[str, str]
    defaults: Mapping[str, str] = field(default_factory=dict)
    parents: tuple["TableSpec", ...] = ()

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def required(self) -> list[str]:
        return [name for name in self.types if name not in self.defaults]

    @property
    def formatted(self) -> list[str]:
        """The columns that must be parsed from strings into dates, timestamps or numbers."""
        return [name for name, dtype in self.types.items() if dtype != "string"]

    @property
    def schema(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.types.items())

    @property
    def text_schema(self) -> str:
        """The DDL schema of the table's export, in which every column is a string."""
        return ", ".join(f"{name} string" for name in self.types)


CUSTOMERS = TableSpec(
    "customers",
    "customer",
    {"customer_id": "string", "zone": "string", "signup_date": "date"},
)
SUPPLIERS = TableSpec(
    "suppliers",
    "supplier",
    {
        "supplier_id": "string",
        "supplier_name": "string",
        "supply_category": "string",
        "zone": "string",
    },
)
OPERATORS = TableSpec(
    "operators",
    "operator",
    {"operator_id": "string", "zone": "string", "service_category": "string"},
)
DIMENSIONS = (CUSTOMERS, SUPPLIERS, OPERATORS)

REQUESTS = TableSpec(
    "requests",
    "request",
    {
        "request_id": "string",
        "customer_id": "string",
        "supplier_id": "string",
        "operator_id": "string",
        "requested_at": "timestamp_ntz",
        "amount": AMOUNT_TYPE,
        "duration_min": "int",
        "status": "string",
    },
    defaults={"amount": "0", "duration_min": "0"},
    parents=DIMENSIONS,
)
CALENDAR = TableSpec(
    "calendar",
    "day",
    {
        "date_key": "int",
        "calendar_date": "date",
        "year": "int",
        "month_num": "int",
        "day_num": "int",
        "weekday_name": "string",
        "is_weekend": "int",
    },
)

EXPORTED_TABLES = (*DIMENSIONS, REQUESTS)
STAR_TABLES = (*DIMENSIONS, CALENDAR, REQUESTS)

# The Italian names of the tables and columns, accepted in CSV exports and in SQL statements.
ITALIAN_NAMES = {
    "customers": "clienti",
    "suppliers": "fornitori",
    "operators": "operatori",
    "calendar": "tempo",
    "requests": "richieste",
    "customer_id": "id_cliente",
    "zone": "zona",
    "signup_date": "data_iscrizione",
    "supplier_id": "id_fornitore",
    "supplier_name": "nome",
    "supply_category": "categoria_fornitura",
    "operator_id": "id_operatore",
    "service_category": "tipo_attivita",
    "date_key": "sk_tempo",
    "calendar_date": "data",
    "year": "anno",
    "month_num": "mese",
    "day_num": "giorno",
    "weekday_name": "giorno_settimana",
    "is_weekend": "weekend",
    "request_id": "id_richiesta",
    "requested_at": "data_e_ora",
    "amount": "importo",
    "duration_min": "tempo_erogazione",
    "status": "stato",
}
