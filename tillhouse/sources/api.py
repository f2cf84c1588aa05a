"""CRM or web API source: maps saved JSON responses, one sale per line, to the feed's string columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

from tillhouse.schema import FEED_COLUMNS

# Maps each feed column to its dotted path in a sale document.
SALE_DOCUMENT_PATHS = {
    "row_id": "id",
    "order_id": "order.id",
    "order_date": "order.date",
    "ship_date": "shipping.date",
    "ship_mode": "shipping.mode",
    "customer_id": "customer.id",
    "customer_name": "customer.name",
    "segment": "customer.segment",
    "country": "shipping.address.country",
    "city": "shipping.address.city",
    "state": "shipping.address.state",
    "postal_code": "shipping.address.postal_code",
    "region": "shipping.address.region",
    "product_id": "product.id",
    "category": "product.category",
    "sub_category": "product.sub_category",
    "product_name": "product.name",
    "sales": "amount",
    "quantity": "quantity",
    "discount": "discount",
    "profit": "profit",
}
# The equivalent mapping for sale events, whose field names match the feed columns.
SALE_EVENT_PATHS = {name: f"sale.{name}" for name in FEED_COLUMNS}


def parse_documents(
    lines_df: DataFrame, column_paths: Mapping[str, str] = SALE_DOCUMENT_PATHS
) -> DataFrame:
    """Parse the JSON document in ``line``, adding the ``readable`` flag and the feed columns.

    Values are read as strings regardless of JSON type, and columns missing from ``column_paths`` are null. A line is
    unreadable if it is not a single JSON object matching the schema, or has no mapped fields (e.g. an error response).
    """
    if unknown_columns := sorted(set(column_paths) - set(FEED_COLUMNS)):
        raise ValueError(f"not feed columns: {', '.join(unknown_columns)}")
    document_schema = _build_string_schema(
        [path.split(".") for path in column_paths.values()]
    )
    schema = StructType([*document_schema, StructField("_damaged", StringType())])
    document = F.from_json("line", schema, {"columnNameOfCorruptRecord": "_damaged"})
    column_exprs = dict.fromkeys(FEED_COLUMNS, F.lit(None).cast("string"))
    column_exprs.update(
        {name: F.col(f"_document.{path}") for name, path in column_paths.items()}
    )
    has_content = reduce(
        or_, (F.isnotnull(f"_document.{field.name}") for field in document_schema)
    )
    # The parser stops after the first document, so wrap the line in an array to force it to parse the whole line.
    elements = F.from_json(
        F.concat(F.lit("["), "line", F.lit("]")),
        "array<struct<>>",
        {"allowSingleQuotes": "false"},
    )
    readable = (
        F.isnull("_document._damaged")
        & has_content
        & F.array_size(elements).eqNullSafe(1)
    )
    # Use a generator so the JSON is parsed once; Spark would inline a plain projection into downstream filters.
    parsed_df = lines_df.withColumn("_document", F.explode(F.array(document)))
    return parsed_df.withColumns({"readable": readable, **column_exprs}).drop(
        "_document"
    )


def _build_string_schema(paths: Sequence[Sequence[str]]) -> DataType:
    """Build a nested struct schema with a string leaf field for each path."""
    if not any(paths):
        return StringType()
    field_names = dict.fromkeys(path[0] for path in paths)
    return StructType(
        [
            StructField(
                name, _build_string_schema([p[1:] for p in paths if p[0] == name])
            )
            for name in field_names
        ]
    )
