"""Synthetic low-cardinality tables with deliberately malformed text and other data quality issues.

Nearly every key is duplicated, nearly every ranking has ties, a third of the foreign keys are skewed to
id 1, and any column may be null except the ids and load timestamps that the warehouse guarantees.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

NAMES = [
    "Ada Oak",
    "ada oak",
    " Ada Oak ",
    "Ada Oaks",
    "Aba Oa",
    "Ада Дуб",
    "Ада Дубы",
    "Zoë",
    "Zoë",
]
NAMES += ["", " ", "A", "～ x", "😀 x", "O'Neil \\ ${x}", "line\nbreak"]
EMAILS = [f"{n}@mail.test" for n in range(14)] + ["0@MAIL.TEST", " 1@mail.test", ""]
ADDRESSES = ["1 Elm", "2 Elm", "", "～", "😀", "x" * 1200]
BIRTHDAYS = [
    date(1900, 1, 1),
    date(2000, 2, 29),
    date(1999, 3, 1),
    date(1959, 12, 1),
    date(2024, 10, 1),
]
TYPES = ["toys", "Toys", "soap", "", "woodwork"]
PRICES = [
    Decimal(p) for p in ("0", "0.05", "25", "24.99", "10.01", "-15.05", "999999.99")
]
STATUSES = [
    "created",
    "in progress",
    "delivery",
    "done",
    "done",
    "cancelled",
    "Done",
    "done ",
    "",
]
DAYS = [
    date(2023, 2, 28),
    date(2023, 9, 30),
    date(2023, 10, 1),
    date(2024, 2, 29),
    date(2024, 3, 31),
]
DAYS += [
    date(2024, 4, 1),
    date(2024, 7, 1),
    date(2024, 8, 31),
    date(2024, 9, 1),
    date(2024, 12, 1),
]
LOAD_TIMESTAMPS = [datetime(2023, 5, 5, 2, 30)] * 8 + [
    datetime(2024, 1, 1),
    datetime(2024, 3, 10, 2, 30),
]
LOAD_TIMESTAMPS += [
    datetime(2024, 7, 1),
    datetime(2024, 12, 1),
    datetime(2024, 12, 1, 0, 0, 0, 1),
]
LOAD_TIMESTAMPS += [
    datetime(2024, 12, 15, 2),
    datetime(2025, 1, 1, 3),
    datetime(2026, 1, 1, 2),
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = Random(seed)

    def sample_value(options, null_rate=0.08):
        return None if rng.random() < null_rate else rng.choice(options)

    def sample_foreign_key(dimension_size):
        return 1 if rng.random() < 1 / 3 else rng.randint(1, dimension_size + 3)

    def generate_person(entity):
        domains = {
            "name": NAMES,
            "address": ADDRESSES,
            "birthday": BIRTHDAYS,
            "email": EMAILS,
        }
        return {
            f"{entity}_{column}": sample_value(options)
            for column, options in domains.items()
        }

    def generate_product():
        domains = {
            "name": NAMES[:4],
            "description": ADDRESSES[2:],
            "type": TYPES,
            "price": PRICES,
        }
        return {
            f"product_{column}": sample_value(options, 0.12)
            for column, options in domains.items()
        }

    def generate_order_fields():
        created = sample_value(DAYS)
        completed = (created or DAYS[0]) + timedelta(rng.choice([-2, 0, 1, 4, 9, 45]))
        return {
            "order_created_date": created,
            "order_completion_date": sample_value([completed], 0.5),
            "order_status": sample_value(STATUSES),
        }

    factories = {
        "customer": lambda: generate_person("customer"),
        "craftsman": lambda: generate_person("craftsman"),
    }
    factories["product"] = generate_product
    sizes = {"customer": 150, "craftsman": 30, "product": 60}
    dimensions = {
        entity: [
            factories[entity]()
            | {f"{entity}_id": n + 1, "load_dttm": sample_value(LOAD_TIMESTAMPS, 0)}
            for n in range(size)
        ]
        for entity, size in sizes.items()
    }
    facts = [
        {f"{entity}_id": sample_foreign_key(size) for entity, size in sizes.items()}
        | generate_order_fields()
        | {"order_id": 3 * n - 50, "load_dttm": sample_value(LOAD_TIMESTAMPS, 0)}
        for n in range(3000)
    ]

    def generate_source_row(entity, entity_id):
        """Return the dimension row for an id, sometimes with one value changed, or a new row for an unknown id."""
        new_row = factories[entity]()
        base_row = (
            dimensions[entity][entity_id - 1] if entity_id <= sizes[entity] else new_row
        )
        changes = [rng.choice(list(new_row.items()))] if rng.random() < 0.25 else []
        return base_row | dict(changes) | {f"{entity}_id": entity_id}

    def add_duplicates(rows):
        return rows + rng.choices(rows, k=len(rows) // 5) + rows[:1] * (len(rows) // 2)

    def generate_orders(count):
        rows = []
        for fact in rng.choices(facts, k=count):
            row = {}
            for entity in sizes:
                row |= generate_source_row(entity, fact[f"{entity}_id"]) | {
                    f"{entity}_id": sample_value([fact[f"{entity}_id"]])
                }
            row |= generate_order_fields() | {"order_id": rng.randint(1, count // 2)}
            rows.append(
                row
                | {
                    "order_created_date": sample_value(
                        [fact["order_created_date"]] * 9 + DAYS[:3]
                    )
                }
            )
        return add_duplicates(rows)

    def generate_members(entity):
        return [
            generate_source_row(entity, entity_id)
            for entity_id in range(1, sizes[entity])
        ]

    external_orders = generate_orders(900)
    external_customers = add_duplicates(
        generate_members("customer") + generate_members("customer")[:40]
    )
    customers_by_id = {row["customer_id"]: row for row in external_customers}
    listings = [
        generate_source_row("craftsman", row["craftsman_id"])
        | generate_source_row("product", row["product_id"])
        for row in facts[:400]
    ]
    return {
        "src1_orders_wide": generate_orders(900)
        + [
            row | customers_by_id.get(row["customer_id"], {})
            for row in external_orders[:60]
        ],
        "src2_masters_products": add_duplicates(listings),
        "src2_orders_customers": generate_orders(900),
        "src3_orders": generate_orders(900),
        "src3_craftsmen": generate_members("craftsman"),
        "src3_customers": generate_members("customer"),
        "ext_products_orders": external_orders,
        "ext_customers": external_customers,
        **{f"d_{entity}": rows for entity, rows in dimensions.items()},
        "f_order": facts,
    }
