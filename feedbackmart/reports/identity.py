"""Identity resolution for customer accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lower, trim

from feedbackmart.functions.values import valid_email, valid_phone
from feedbackmart.operators.components import connected_components
from feedbackmart.operators.lookup import join_dimensions
from feedbackmart.sources.scratch import ScratchSpace, materialize


def resolve_identities(customers: DataFrame, path: str) -> DataFrame:
    """Group accounts transitively linked by email or phone number and write them to ``path``.

    Returns ``customer_id``, ``group_id`` (the group's lowest ID) and ``group_size``. To avoid
    pairwise matching, each account links only to the lowest customer ID sharing its email and
    the lowest sharing its phone. A placeholder address used by millions of accounts therefore
    produces only one row per account.
    """
    with ScratchSpace(customers.sparkSession) as scratch:
        anchors = scratch.keep(_with_anchors(customers))
        edges = anchors.select(col("anchor").alias("a"), col("other_anchor").alias("b"))
        components = connected_components(edges, scratch).toDF("anchor", "component")
        joined = join_dimensions(
            anchors, optional={"anchor": components}, row_id="customer_id"
        )
        members = scratch.keep(
            joined.select(
                "customer_id", coalesce("component", "anchor").alias("component")
            )
        )
        groups = members.groupBy("component").agg(
            F.min("customer_id").alias("group_id"), count("*").alias("group_size")
        )
        resolved = join_dimensions(members, {"component": groups}, row_id="customer_id")
        return materialize(resolved.drop("component"), path)


def _with_anchors(customers: DataFrame) -> DataFrame:
    """Map each account to its anchors: the lowest customer IDs sharing its email or phone.

    ``anchor`` is the email anchor, falling back to the phone anchor and then the account's own
    ID. ``other_anchor`` is the phone anchor, or null if the phone is not shared.
    """
    contacts = customers.select(
        "customer_id",
        lower(trim(valid_email())).alias("email"),
        valid_phone().alias("phone"),
    )
    anchor_lookups = {
        column: contacts.groupBy(column)
        .agg(
            F.min("customer_id").alias(f"{column}_anchor"),
            count(column).alias("accounts"),
        )
        .filter(col("accounts") > 1)
        .drop("accounts")
        for column in ("email", "phone")
    }
    return join_dimensions(
        contacts, optional=anchor_lookups, row_id="customer_id"
    ).select(
        "customer_id",
        coalesce("email_anchor", "phone_anchor", "customer_id").alias("anchor"),
        col("phone_anchor").alias("other_anchor"),
    )
