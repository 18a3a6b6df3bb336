"""Accounts that belong to one customer: linked by a name or an email address, directly or in chains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from receivables.functions import money2, strip_ws, trim_key
from receivables.sources.tables import materialize


def account_links(invoices: DataFrame, contacts: DataFrame) -> DataFrame:
    """Pairs (a, b) of accounts that share a name or an address, ignoring case and outer white space.

    Each account is paired with the least one that has the same name or address: that links
    all of them with as many pairs as there are accounts.
    """
    names = invoices.select(trim_key("acctno").alias("a"), F.lit("name").alias("kind"), strip_ws(F.lower("name")).alias("shared"))
    emails = contacts.select(trim_key("acctno").alias("a"), F.lit("email").alias("kind"), F.explode(F.split("email", "[;,]")).alias("shared"))
    marks = names.unionByName(emails.withColumn("shared", strip_ws(F.lower("shared")))).where("a IS NOT NULL AND shared <> ''").distinct()
    marks = materialize(marks, "account_marks")
    least = marks.groupBy("kind", "shared").agg(F.min("a").alias("b"), F.count("*").alias("n")).where("n > 1")
    return marks.join(least, ["kind", "shared"]).where("a <> b").select("a", "b").distinct()


def linked_groups(links: DataFrame) -> DataFrame:
    """Columns node and group for the nodes of ``links`` (a, b): equal for nodes that are connected.

    Every round puts the nodes in a new random order, and each node joins the first among its
    neighbours and itself. Only nodes that others joined remain, with the links between them,
    so the links shrink by a constant factor however long their chains are. The name of a
    group is one of its nodes.
    """
    rounds = []
    links = materialize(links, "links")
    while not links.isEmpty():
        ranked = lambda node: F.struct(F.xxhash64(F.lit(len(rounds)), node).alias("rank"), F.col(node).alias("node"))
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = both.groupBy("a").agg(F.min(ranked("b")).alias("first"))
        joined = materialize(first.select(F.col("a").alias("node"), F.least("first", ranked("a"))["node"].alias("group")), "links_joined")
        rounds.append(joined)
        of = lambda end: joined.select(F.col("node").alias(end), F.col("group").alias(f"{end}_group"))
        links = materialize(links.join(of("a"), "a").join(of("b"), "b").where("a_group <> b_group")
                            .select(F.least("a_group", "b_group").alias("a"), F.greatest("a_group", "b_group").alias("b")).distinct(), "links")
    if not rounds:
        return links.select(F.col("a").alias("node"), F.col("b").alias("group"))
    groups = rounds.pop()
    while rounds:
        later = groups.select(F.col("node").alias("group"), F.col("group").alias("final"))
        groups = rounds.pop().join(later, "group", "left").select("node", F.coalesce("final", "group").alias("group"))
    return groups


def linked_accounts(invoices: DataFrame, contacts: DataFrame, overdue: DataFrame) -> DataFrame:
    """Every account with its customer (the least linked account), and what both owe overdue."""
    accounts = invoices.select(trim_key("acctno").alias("acctno")).union(contacts.select(trim_key("acctno"))).where("acctno IS NOT NULL").distinct()
    owed = overdue.groupBy(trim_key("acctno").alias("acctno")).agg(F.sum("oa").alias("owed"))
    groups = linked_groups(account_links(invoices, contacts)).withColumnRenamed("node", "acctno")
    rows = materialize(accounts.join(groups, "acctno", "left").join(owed, "acctno", "left").select(
        "acctno", F.coalesce("group", "acctno").alias("group"), money2(F.coalesce("owed", F.lit(0))).alias("overdue")), "accounts_in_groups")
    customers = rows.groupBy("group").agg(F.min("acctno").alias("customer_id"), F.count("*").alias("accounts"),
                                          money2(F.sum("overdue")).alias("customer_overdue"))
    return rows.join(customers, "group").select("acctno", "customer_id", "accounts", "overdue", "customer_overdue")
