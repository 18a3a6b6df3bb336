"""What will stay unpaid: loss allowances by age, and how likely each invoice is paid late."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from receivables.functions import as_of_lit, midnights_between, money
from receivables.operators.documents import PAID_BY, billed_documents, received, with_settlement

# Last day of each age band.
LOSS_BANDS = ((30, "0-30"), (60, "31-60"), (90, "61-90"), (180, "91-180"), (360, "181-360"))
OLDEST_BAND = "over 360"


def loss_allowance(invoices: DataFrame, payments: DataFrame, before: str, now: str, void_status: int = 11) -> DataFrame:
    """Per company and age band: what was unpaid ``before``, how much of that still is ``now``,
    and the same share of what is unpaid now as the allowance.

    Documents count from their first posting date; those without one are left out. Both
    instants are read off one sum of payments per document.
    """
    instants = {"before": before, "now": now}
    paid = received(payments, now, void_status).groupBy(*PAID_BY).agg(*[
        F.sum(F.when(F.col("period_date") <= as_of_lit(t), F.col("amount"))).alias(f"paid_{name}") for name, t in instants.items()])
    documents = billed_documents(invoices, void_status).join(paid, PAID_BY, "left")
    zero = F.lit(0)
    unpaid = documents.select("company_no", "posted", *[
        F.when(F.col("posted") <= as_of_lit(t), F.greatest(F.col("total") - F.coalesce(f"paid_{name}", zero), zero)).otherwise(zero).alias(name)
        for name, t in instants.items()])

    def band(instant):
        age, label = midnights_between(F.col("posted"), as_of_lit(instant)), F
        for last, name in LOSS_BANDS:
            label = label.when(age <= last, name)
        return label.otherwise(OLDEST_BAND).alias("band")

    # A document counts in the band of its age then and in that of its age now.
    then = F.struct(band(before), F.col("before").alias("unpaid_before"), F.least("before", "now").alias("still_unpaid"), (zero * F.col("now")).alias("unpaid_now"))
    today = F.struct(band(now), (zero * F.col("before")).alias("unpaid_before"), (zero * F.col("now")).alias("still_unpaid"), F.col("now").alias("unpaid_now"))
    sums = (unpaid.select("company_no", F.inline(F.array(then, today))).where("unpaid_before > 0 OR unpaid_now > 0")
            .groupBy("company_no", "band").agg(*[money(F.sum(c)).alias(c) for c in ("unpaid_before", "still_unpaid", "unpaid_now")]))
    rate = F.when(F.col("unpaid_before") > 0, F.col("still_unpaid").cast("double") / F.col("unpaid_before").cast("double"))
    return sums.select("company_no", "band", "unpaid_before", "still_unpaid", rate.alias("loss_rate"), "unpaid_now",
                       (rate * F.col("unpaid_now").cast("double")).alias("allowance"))


def still_owed_by_age(stays: DataFrame) -> DataFrame:
    """The share of documents not yet settled so many days after their issue, per kind.

    ``stays`` has a row per document: kind, days (until it was settled or, if it was not,
    until today) and settled. Documents of every age count for as long as they were watched
    (the Kaplan-Meier estimate), so open ones are neither ignored nor taken as never paid.
    The result has one row per kind, with the shares of day 0, 1, 2... in an array as long
    as the oldest document is old.
    """
    seen = stays.groupBy("kind", "days").agg(F.count("*").alias("ended"), F.count_if("settled").alias("paid"))
    every_day = seen.groupBy("kind").agg(F.max("days").alias("last")).select(
        "kind", F.explode(F.sequence(F.lit(0), "last")).alias("days"), F.lit(0).alias("ended"), F.lit(0).alias("paid"))
    days = seen.unionByName(every_day).groupBy("kind", "days").agg(F.sum("ended").alias("ended"), F.sum("paid").alias("paid"))
    by_day = Window.partitionBy("kind").orderBy("days")
    watched = F.sum("ended").over(by_day.rowsBetween(0, Window.unboundedFollowing))
    owed = days.withColumn("stay", 1 - F.col("paid") / watched).withColumn("owed", F.product("stay").over(by_day))
    return owed.groupBy("kind").agg(F.transform(F.array_sort(F.collect_list(F.struct("days", "owed"))), lambda x: x["owed"]).alias("owed"))


def late_payment_risk(invoices: DataFrame, payments: DataFrame, as_of: str, void_status: int = 11) -> DataFrame:
    """The probability that each open document due after today is not settled by its due day.

    It is the share still owed at the age the document has on its due day, among documents
    still owed at the age it has today. Documents of one line and of several are told apart,
    as each line is paid on its own. Nothing dated after ``as_of`` is used.
    """
    today = as_of_lit(as_of)
    issued = billed_documents(invoices, void_status).where(F.col("issued") <= today)
    documents = with_settlement(issued, payments, as_of, void_status).withColumn("kind", F.col("lines") > 1)
    age = lambda at: F.greatest(midnights_between(F.col("issued"), at), F.lit(0))
    owed = still_owed_by_age(documents.select("kind", age(F.coalesce("settled_at", today)).alias("days"), F.col("settled_at").isNotNull().alias("settled")))
    pending = documents.where(F.col("settled_at").isNull() & (F.to_date("due") > F.to_date(today)))
    share = lambda days: F.get("owed", F.least(days, F.size("owed") - 1))
    return pending.join(owed, "kind").select(
        "acctno", F.col("number").alias("doc_no"), F.col("category").alias("doc_category"), "doc_status", F.col("due").alias("due_date"),
        money(F.col("total")).alias("total"), (share(age(F.col("due"))) / share(age(today))).alias("p_late"))
