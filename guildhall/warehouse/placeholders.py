"""Insert placeholders for deleted dimension rows so orphaned facts are included in reports again."""

from datetime import datetime

from pyspark.sql.functions import count, lit

from guildhall.functions.dates import timestamp_literal
from guildhall.operators.frames import create_empty_df
from guildhall.schemas import FACT, LONG, Entity, layout
from guildhall.storage.scratch import materialize_with_metrics, scratch_scope
from guildhall.storage.table import Table
from guildhall.warehouse.store import Warehouse


def placeholder_ids(warehouse: Warehouse, dimension: Entity) -> Table:
    """Return the audit table of placeholder ids added to a dimension."""
    return warehouse.side_table(
        f"placeholder_{dimension.name}_ids", layout(**{dimension.id: LONG})
    )


@scratch_scope()
def add_placeholders(
    warehouse: Warehouse, dimension: Entity, load_time: datetime
) -> None:
    """Append a row with only an id and load metadata for each fact foreign key missing from the dimension.

    Existing rows are not rewritten. The load timestamp makes the next report refresh pick up the orders.
    """
    table = warehouse[dimension]
    audit_table = placeholder_ids(warehouse, dimension)
    used_ids = warehouse[FACT].read().select(dimension.id).distinct()
    missing_ids, metrics = materialize_with_metrics(
        used_ids.join(table.read(), dimension.id, "left_anti"), ids=count("*")
    )
    if not metrics["ids"]:
        return
    audit_table.append(missing_ids.join(audit_table.read(), dimension.id, "left_anti"))
    load_no = table.last_load + 1
    with_metadata = missing_ids.withColumns(
        {"load_dttm": timestamp_literal(load_time), "load_no": lit(load_no)}
    )
    placeholders = create_empty_df(warehouse.spark, table.schema).unionByName(
        with_metadata, allowMissingColumns=True
    )
    table.append(placeholders, last_load=load_no)
