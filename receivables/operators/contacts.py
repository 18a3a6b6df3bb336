"""Billing-desk contacts and the address book built from their free-text email fields."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from receivables.config import ROLE_PATTERNS, Rules
from receivables.functions import code, strip_ws


def contact_roles(contacts: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """One row per billing contact and role (to, cc, from), in a single scan.

    Billing desk: division and department as configured (ignoring case and
    trailing blanks) with a non-blank email. Roles come from role codes found
    anywhere in ``ccode``, ignoring case; a contact may hold several or none.
    """
    desk = contacts.where(
        (code("division") == rules.billing_division.upper())
        & (code("depart") == rules.billing_depart.upper())
        & F.col("email").isNotNull() & (F.trim("email") != "")
    )
    roles = F.filter(
        F.array(*[F.when(F.col("ccode").rlike(f"(?i){pat}"), F.lit(role)) for role, pat in ROLE_PATTERNS]),
        lambda r: r.isNotNull(),
    )
    return desk.select(
        "contact_id", strip_ws("acctno").alias("acctno"), F.explode(roles).alias("role"), "email")


def address_book(roles: DataFrame) -> DataFrame:
    """Distinct addresses per (account, role), first spelling and order kept.

    Values split at ';' and ','; items stripped, empties dropped; items taken in
    contact_id order then position, and an item equal (ignoring case) to an
    earlier one of the same account and role is skipped. De-duplication is a
    grouped ``min`` over (contact_id, position); only each account's own
    addresses are collected.
    """
    items = (
        roles.where(F.col("acctno").isNotNull() & (F.col("acctno") != ""))
        .select("acctno", "role", "contact_id",
                F.posexplode(F.split(strip_ws("email"), "[;,]")).alias("pos", "item"))
        .withColumn("item", strip_ws("item"))
        .where(F.col("item") != "")
    )
    first = items.groupBy("acctno", "role", F.lower("item").alias("_k")).agg(
        F.min(F.struct("contact_id", "pos", "item")).alias("_f"))
    return first.groupBy("acctno", "role").agg(
        F.transform(F.array_sort(F.collect_list("_f")), lambda s: s["item"]).alias("emails"))
