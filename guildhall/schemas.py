"""Schema definitions for the staged orders and the four star schema tables."""

from dataclasses import dataclass, field

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LONG = LongType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
PRICE = DecimalType(12, 2)
AMOUNT = DecimalType(22, 2)


def layout(**columns: DataType) -> StructType:
    """Build a schema from the given columns, preserving their order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _person_columns(role: str) -> dict[str, DataType]:
    columns = {
        "id": LONG,
        "name": TEXT,
        "address": TEXT,
        "birthday": DATE,
        "email": TEXT,
    }
    return {f"{role}_{name}": data_type for name, data_type in columns.items()}


PROGRESS_COLUMNS = {
    "order_created_date": DATE,
    "order_completion_date": DATE,
    "order_status": TEXT,
}
ORDER_COLUMNS = {"order_id": LONG, **PROGRESS_COLUMNS}
CRAFTSMAN_COLUMNS = _person_columns("craftsman")
CUSTOMER_COLUMNS = _person_columns("customer")
PRODUCT_COLUMNS = {
    "product_id": LONG,
    "product_name": TEXT,
    "product_description": TEXT,
    "product_type": TEXT,
    "product_price": PRICE,
}

STAGED_ORDER_SCHEMA = layout(
    **ORDER_COLUMNS, **CRAFTSMAN_COLUMNS, **PRODUCT_COLUMNS, **CUSTOMER_COLUMNS
)

# Valid order statuses, in lifecycle order.
STATUSES = ("created", "in progress", "delivery", "done")
OPEN_STATUSES = STATUSES[:-1]


@dataclass(frozen=True)
class Entity:
    """A warehouse table definition: upserts match rows on ``key`` and overwrite ``attributes``.

    A large table is partitioned by the month of its ``month_column``, which must be part of the key.
    A table without one is hash-bucketed by key.
    """

    name: str
    table: str
    key: tuple[str, ...]
    attributes: tuple[str, ...]
    schema: StructType = field(compare=False, repr=False)
    month_column: str | None = None

    @property
    def id(self) -> str:
        """The name of the surrogate key column."""
        return f"{self.name}_id"

    @property
    def columns(self) -> tuple[str, ...]:
        """The columns populated from a delivery: the natural key and the attributes."""
        return self.key + self.attributes

    @property
    def stamp(self) -> str:
        """The alias used for this table's ``load_dttm`` column in joins."""
        return f"{self.name}_load_dttm"


CRAFTSMAN = Entity(
    name="craftsman",
    table="d_craftsman",
    key=("craftsman_name", "craftsman_email"),
    attributes=("craftsman_address", "craftsman_birthday"),
    schema=layout(**CRAFTSMAN_COLUMNS, load_dttm=TIMESTAMP),
)
PRODUCT = Entity(
    name="product",
    table="d_product",
    key=("product_name", "product_description", "product_price"),
    attributes=("product_type",),
    schema=layout(**PRODUCT_COLUMNS, load_dttm=TIMESTAMP),
)
CUSTOMER = Entity(
    name="customer",
    table="d_customer",
    key=("customer_name", "customer_email"),
    attributes=("customer_address", "customer_birthday"),
    schema=layout(**CUSTOMER_COLUMNS, load_dttm=TIMESTAMP),
)
FACT = Entity(
    name="order",
    table="f_order",
    key=("product_id", "craftsman_id", "customer_id", "order_created_date"),
    attributes=("order_completion_date", "order_status"),
    schema=layout(
        order_id=LONG,
        product_id=LONG,
        craftsman_id=LONG,
        customer_id=LONG,
        **PROGRESS_COLUMNS,
        load_dttm=TIMESTAMP,
    ),
    month_column="order_created_date",
)

DIMENSIONS = (CRAFTSMAN, PRODUCT, CUSTOMER)
ENTITIES = (*DIMENSIONS, FACT)
DIMENSION_KEYS = tuple(column for dimension in DIMENSIONS for column in dimension.key)
