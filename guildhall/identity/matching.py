"""Fuzzy name matching and identity resolution across customer accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lit,
    min_by,
    nullif,
    struct,
)

from guildhall.functions.columns import normalize_text, all_not_null
from guildhall.functions.dates import (
    PLACEHOLDER_DATE,
    date_literal,
    nullify_placeholder_birthday,
)
from guildhall.identity.lineage import get_source_accounts
from guildhall.operators.components import connected_components
from guildhall.operators.fuzzy import edit_distance_join
from guildhall.operators.joins import Lookup, join_lookups
from guildhall.operators.numbering import with_new_ids
from guildhall.schemas import CUSTOMER, CUSTOMER_COLUMNS
from guildhall.sources.delivery import EXTERNAL, Delivery
from guildhall.storage.scratch import materialize, materialize_if_costly
from guildhall.warehouse.star import read_table

_ACCOUNT_KEY = ["source", "customer_id"]


def find_fuzzy_matches(
    incoming: DataFrame, existing: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Find the closest existing customer for each incoming customer without an exact match.

    Candidates must have the same birthday. Names are trimmed and lowercased, and no candidate
    within ``max_edits`` is missed. Ties go to the lowest id. Names are deduplicated per birthday
    before they are compared.
    """
    existing_keys = (
        existing.select(*CUSTOMER.key).where(all_not_null(CUSTOMER.key)).distinct()
    )
    distinct_incoming = incoming.select(
        CUSTOMER.id, *CUSTOMER.key, "customer_birthday"
    ).distinct()
    unmatched = join_lookups(
        distinct_incoming, Lookup(existing_keys, CUSTOMER.key, "left_anti"), costly=True
    )
    unmatched = materialize(_normalize_names(unmatched, "name").distinct())
    existing_names = (
        _normalize_names(existing, "stored_name")
        .groupBy("birthday", "stored_name")
        .agg(F.min("customer_id").alias("stored_id"), count("*").alias("stored_rows"))
    )
    unmatched_names = unmatched.select("birthday", "name").distinct()
    pairs = edit_distance_join(
        unmatched_names,
        existing_names,
        ["birthday"],
        ("name", "stored_name"),
        max_edits,
    )
    return (
        join_lookups(
            unmatched, Lookup(pairs, unmatched_names.columns), spread=[CUSTOMER.id]
        )
        .groupBy(
            col("customer_id").alias("ext_customer_id"), "stored_id", "stored_rows"
        )
        .agg(F.min("distance").alias("distance"))
        .groupBy("ext_customer_id")
        .agg(
            min_by("stored_id", struct("distance", "stored_id")).alias(
                "warehouse_customer_id"
            ),
            F.min("distance").alias("distance"),
            F.sum("stored_rows").alias("candidates"),
        )
    )


def _normalize_names(customers: DataFrame, output_col: str) -> DataFrame:
    """Select id, birthday and normalized name for customers with a name and a non-placeholder birthday."""
    return customers.select(
        "customer_id",
        nullify_placeholder_birthday("customer_birthday").alias("birthday"),
        normalize_text("customer_name").alias(output_col),
    ).where(all_not_null(["birthday", output_col]))


def resolve_persons(accounts: DataFrame) -> DataFrame:
    """Group accounts, keyed by ``source`` and customer id, into persons using connected components.

    Two accounts match if they share an email, or a name and non-placeholder birthday. Matches are
    transitive. Each person is identified by their lowest account key.
    """
    empty_string = lit("")
    profiles = materialize(
        accounts.select(
            *_ACCOUNT_KEY,
            nullif(normalize_text("customer_email"), empty_string).alias("email"),
            nullif(normalize_text("customer_name"), empty_string).alias("name"),
            nullify_placeholder_birthday("customer_birthday").alias("birthday"),
        ).distinct()
    )
    nodes = materialize(
        with_new_ids(profiles.select(*_ACCOUNT_KEY).distinct(), "node", 0, _ACCOUNT_KEY)
    )
    components = connected_components(
        _build_match_edges(join_lookups(profiles, Lookup(nodes, _ACCOUNT_KEY)))
    )
    labelled_nodes = nodes.join(components, "node", "left")
    members = materialize(
        labelled_nodes.select(
            *_ACCOUNT_KEY, coalesce("component", "node").alias("component")
        )
    )
    persons = members.groupBy("component").agg(
        F.min(struct(*_ACCOUNT_KEY)).alias("person"), count("*").alias("accounts")
    )
    return join_lookups(members, Lookup(persons, ["component"])).select(
        *_ACCOUNT_KEY,
        col("person.source").alias("person_source"),
        col("person.customer_id").alias("person_customer_id"),
        "accounts",
    )


def _build_match_edges(profiles: DataFrame) -> DataFrame:
    """Build edges from each account's ``node`` to the lowest node with the same match key.

    This yields the same components as linking all pairs. A match key is a (text, day) pair. Email
    keys use the placeholder date so that they never collide with name keys.
    """
    email_key = struct(
        col("email").alias("text"), date_literal(PLACEHOLDER_DATE).alias("day")
    )
    name_key = struct(col("name").alias("text"), col("birthday").alias("day"))
    key_cols = ["text", "day"]
    match_keys = materialize_if_costly(
        profiles.select("node", inline(array(email_key, name_key))).where(
            all_not_null(key_cols)
        )
    )
    key_groups = match_keys.groupBy(*key_cols).agg(
        F.min("node").alias("other"), count("*").alias("holders")
    )
    return join_lookups(
        match_keys,
        Lookup(key_groups.where(col("holders") > 1), key_cols),
        spread=["node"],
    )


def external_customer_fuzzy_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find external customers who look new but probably exist under a different spelling.

    Loading them unchanged would create duplicate customers. Each row gives the closest warehouse
    customer with the same birthday, the edit ``distance`` between the names, and the number of
    ``candidates`` within two edits.
    """
    external_customers = Delivery.from_folder(spark, data_dir)[EXTERNAL.customers]
    return find_fuzzy_matches(external_customers, read_table(spark, data_dir, CUSTOMER))


def customer_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each customer account in the sources and the warehouse ('dwh') to a person.

    Accounts match on email, or on name and birthday. Matches are transitive, so a person's accounts
    need not all match directly. ``accounts`` is the number of accounts that the person has.
    """
    customers = read_table(spark, data_dir, CUSTOMER)
    dwh_accounts = customers.select(lit("dwh").alias("source"), *CUSTOMER_COLUMNS)
    return resolve_persons(
        get_source_accounts(Delivery.from_folder(spark, data_dir)).unionByName(
            dwh_accounts
        )
    )
