"""The data model: the feed's columns, the warehouse's tables and the two star schemas."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(38,2)"
UNKNOWN = "UNKNOWN"

# The 21 columns of the sales feed in file order, with their data types in Silver and Gold.
FEED_TYPES = {
    "row_id": "bigint",
    "order_id": "string",
    "order_date": "date",
    "ship_date": "date",
    "ship_mode": "string",
    "customer_id": "string",
    "customer_name": "string",
    "segment": "string",
    "country": "string",
    "city": "string",
    "state": "string",
    "postal_code": "string",
    "region": "string",
    "product_id": "string",
    "category": "string",
    "sub_category": "string",
    "product_name": "string",
    "sales": AMOUNT_TYPE,
    "quantity": "int",
    "discount": "decimal(5,2)",
    "profit": AMOUNT_TYPE,
}
FEED_COLUMNS = tuple(FEED_TYPES)

# Business key: rows that match on these columns describe the same sale, regardless of row id.
SALE_KEY = ("order_id", "product_id", "customer_id")

# Declared maximum length, in characters, of each Silver string column.
LENGTH_LIMITS = {
    "order_id": 50,
    "ship_mode": 50,
    "customer_id": 50,
    "customer_name": 150,
    "segment": 50,
    "country": 50,
    "city": 50,
    "state": 50,
    "postal_code": 20,
    "region": 50,
    "product_id": 50,
    "category": 150,
    "sub_category": 150,
    "product_name": 250,
}

# The non-key columns of a fact table.
FACT_VALUE_COLUMNS = ("ship_mode", "sales", "quantity", "discount", "profit")


@dataclass(frozen=True)
class Table:
    """A warehouse table definition.

    Attributes:
        layer: The warehouse layer, which determines the table's parent directory.
        name: The table name, unique across layers.
        columns: The Spark type of each column, in order.
        required: Non-nullable columns, validated on every write.
        counter: A monotonically increasing column, either a surrogate key or a load timestamp. Its high-water mark
            is recorded so that later loads can continue from it without a scan.
        partition_by: The columns that partition the table on disk.
        sort_by: The lookup columns, which compaction uses as the sort order.
        bloom_filters: Columns used for point lookups that the sort order does not cover.
    """

    layer: str
    name: str
    columns: Mapping[str, str]
    required: Sequence[str] = ()
    counter: str | None = None
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    bloom_filters: Sequence[str] = ()

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )


@dataclass(frozen=True)
class Dimension:
    """A dimension with one member per ``natural_key``, descriptive ``attributes`` and a ``surrogate_key``.

    The ``optional`` columns of the natural key are nullable and are compared with null-safe equality.
    """

    name: str
    surrogate_key: str
    natural_key: tuple[str, ...]
    attributes: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()

    @property
    def table(self) -> Table:
        """The Gold dimension table."""
        columns = {
            self.surrogate_key: "bigint",
            **_get_feed_types(*self.natural_key, *self.attributes),
        }
        required = _exclude_columns(columns, *self.optional)
        return Table(
            "gold",
            f"dim_{self.name}",
            columns,
            required,
            self.surrogate_key,
            sort_by=self.natural_key,
        )


@dataclass(frozen=True)
class StarSchema:
    """A fact table with one row per sale line, and its dimensions."""

    name: str
    dimensions: tuple[Dimension, ...]

    @property
    def facts(self) -> Table:
        """The Gold fact table."""
        keys = (
            "fact_sk",
            "row_id",
            *(dimension.surrogate_key for dimension in self.dimensions),
        )
        columns = {
            **dict.fromkeys(keys, "bigint"),
            **_get_feed_types(*FACT_VALUE_COLUMNS),
        }
        return Table(
            "gold",
            f"fact_{self.name}",
            columns,
            tuple(columns),
            "fact_sk",
            sort_by=("row_id",),
        )

    @property
    def facts_by_month(self) -> Table:
        """The fact table partitioned by order month. Facts without a date member have a null month."""
        columns = {**self.facts.columns, "order_month": "date"}
        return replace(self.facts, columns=columns, partition_by=("order_month",))

    @property
    def calendar(self) -> Dimension:
        """The dimension that holds the order date."""
        return next(
            dimension
            for dimension in self.dimensions
            if "order_date" in dimension.natural_key
        )

    @property
    def tables(self) -> tuple[Table, ...]:
        """All tables in the star schema, in load order."""
        return (*(dimension.table for dimension in self.dimensions), self.facts)


def _get_feed_types(*names: str) -> dict[str, str]:
    return {name: FEED_TYPES[name] for name in names}


def _exclude_columns(columns: Mapping[str, str], *excluded: str) -> tuple[str, ...]:
    return tuple(name for name in columns if name not in excluded)


_LOAD_METADATA = {
    "_ingested_at": "timestamp_ntz",
    "_source_file": "string",
    "_load_id": "string",
}
_FILE_ORIGIN = {
    "arrived_at": "timestamp_ntz",
    "source_system": "string",
    "source_version": "string",
    "sent_by": "string",
}
_SILVER_COLUMNS = {**FEED_TYPES, "_processed_at": "timestamp_ntz"}

LANDING_FILES = Table(
    "landing", "landing_files", {"source_file": "string", **_FILE_ORIGIN}
)
LANDING_LINES = Table(
    "landing",
    "landing_lines",
    {"source_file": "string", "line_no": "bigint", "line": "string"},
)
API_LINES = Table(
    "landing",
    "api_lines",
    {"line_id": "bigint", "source_file": "string", "body": "string"},
)

BRONZE = Table(
    "bronze",
    "bronze_raw",
    {**dict.fromkeys(FEED_COLUMNS, "string"), **_LOAD_METADATA},
    required=tuple(_LOAD_METADATA),
    counter="_ingested_at",
    bloom_filters=("row_id",),
)
UNREADABLE_LINES = Table(
    "bronze",
    "unreadable_lines",
    {"line_no": "bigint", "line": "string", **_LOAD_METADATA},
)
SKIPPED_FILES = Table("bronze", "skipped_files", _LOAD_METADATA)
EVIDENCE = Table(
    "bronze",
    "evidence",
    {
        "source_file": "string",
        "line_no": "bigint",
        "original_content": "string",
        **_FILE_ORIGIN,
        "_ingested_at": "timestamp_ntz",
        "_load_id": "string",
    },
    required=("_ingested_at", "_load_id"),
    counter="_ingested_at",
)

SILVER = Table(
    "silver",
    "silver_lines",
    _SILVER_COLUMNS,
    required=_exclude_columns(_SILVER_COLUMNS, "order_date", "ship_date"),
    counter="_processed_at",
    sort_by=("row_id",),
)
QUARANTINE = Table(
    "silver", "quarantine", {**BRONZE.columns, "reasons": "array<string>"}
)

CUSTOMER = Dimension(
    "customer", "customer_sk", ("customer_id",), ("customer_name", "segment")
)
PRODUCT = Dimension(
    "product",
    "product_sk",
    ("product_id",),
    ("category", "sub_category", "product_name"),
)
LOCATION = Dimension(
    "location", "location_sk", ("country", "state", "city", "postal_code"), ("region",)
)
DATE_PAIR = Dimension(
    "date", "date_sk", ("order_date", "ship_date"), optional=("ship_date",)
)
DAY = Dimension("day", "date_sk", ("order_date",))

SALES_STAR = StarSchema("sales", (CUSTOMER, PRODUCT, LOCATION, DATE_PAIR))
DAILY_STAR = StarSchema("daily_sales", (CUSTOMER, PRODUCT, DAY))
STARS = (SALES_STAR, DAILY_STAR)
FACTS = SALES_STAR.facts

RUN_LOG = Table(
    "ops",
    "run_log",
    {
        "run_id": "bigint",
        "load_id": "string",
        "feed": "string",
        "step": "string",
        "scheduled_at": "timestamp_ntz",
        "attempt": "int",
        "started_at": "timestamp_ntz",
        "ended_at": "timestamp_ntz",
        "status": "string",
        "rows_read": "bigint",
        "rows_rejected": "bigint",
        "error_text": "string",
    },
)

LAYER_TABLES = (BRONZE, SILVER, *SALES_STAR.tables)
CORE_TABLES = (LANDING_FILES, LANDING_LINES, *LAYER_TABLES, RUN_LOG)
