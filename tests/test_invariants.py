"""Invariants, brute-force checks and plan checks over the sample ledgers."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from receivables import jobs
from receivables.operators.statements import number_within_groups


@pytest.fixture(scope="module")
def sf(data_dir):
    return f"{data_dir}/sf0.01"


def test_statement_totals_add_up_to_the_report(spark, sf):
    report = jobs.overdue_report(spark, sf).agg(F.sum("coa"), F.count("*")).first()
    stm = jobs.reminder_statements(spark, sf).agg(F.sum("total_amount"), F.sum("invoice_count")).first()
    assert (stm[0], stm[1]) == (report[0], report[1])


def test_no_customer_address_in_test_or_safe_runs(spark, sf):
    r = jobs.SETTINGS.routing
    internal = [a.lower() for a in (*r.global_cc, r.test_address, *r.safe_to, *r.safe_cc)]
    book = jobs.address_book(spark, sf).select(F.explode("emails").alias("e")).select(
        F.lower("e").alias("e")).distinct().where(~F.col("e").isin(internal))
    for mode in ("test", "trial-safe"):
        out = jobs._run(spark, sf, mode).outbox
        sent = out.select(F.explode("envelope").alias("e")).select(F.lower("e").alias("e"))
        assert sent.join(book, "e").count() == 0, mode


def test_results_do_not_depend_on_shuffle_partitions(spark, sf):
    from compare import spark_rows
    before = spark.conf.get("spark.sql.shuffle.partitions")
    a = spark_rows(jobs.aging_report(spark, sf))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = spark_rows(jobs.aging_report(spark, sf))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def test_numbering_within_groups_matches_a_plain_row_number(spark):
    rng = random.Random(3)
    # One hot group holds most rows, as one very large customer would.
    rows = [("hot" if rng.random() < 0.6 else f"g{rng.randint(1, 40)}", rng.randint(1, 500), i)
            for i in range(5000)]
    df = spark.createDataFrame(rows, "g string, k int, id int")
    got = number_within_groups(df, ("g",), ("k", "id"), partitions=7)
    want = df.withColumn("position", F.row_number().over(Window.partitionBy("g").orderBy("k", "id")))
    assert sorted(got.collect()) == sorted(want.collect())


def test_numbering_is_gapless_with_more_columns_and_rows(spark):
    df = spark.range(1_200_000).select((F.col("id") % 3 == 0).alias("g"), F.xxhash64("id").alias("k"), F.sha2(F.col("id").cast("string"), 256).alias("carried"))
    got = number_within_groups(df, ("g",), ("k",)).groupBy("g").agg(
        F.count("*").alias("n"), F.count_distinct("position").alias("distinct"), F.max("position").alias("highest"))
    assert all(r.n == r.distinct == r.highest for r in got.collect())


def test_credit_history_agrees_with_the_closed_form(spark, sf):
    # A credit left with a sub-cent residue (say -0.0033) is still open by its
    # history and shows 0.00 once rounded; the closed form rounds to 0.00 too.
    # Those keys are checked on their values; every other single-total key agrees.
    c = jobs.credit_balance_crosscheck(spark, sf).where(F.col("total_sets") == 1)
    residue = F.col("history") == 0
    assert c.where(~residue & ~F.col("agree")).count() == 0
    assert c.where(residue & (F.col("closed_form") != 0)).count() == 0


PLAN_JOBS = ("overdue_report", "overdue_invoices_sql", "aging_report", "reminder_statements",
             "statement_invoice_rows", "aging_month_end_series", "overdue_month_end_series",
             "rendered_statements", "net_exposure_by_account")


def test_scan_reads_only_needed_columns(spark, sf):
    plan = jobs.customer_po(spark, sf)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<doc_no:string,cust_po:string>" in plan


def test_date_cut_off_reaches_the_payment_scan(spark, sf):
    plan = jobs.payment_totals(spark, sf)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(period_date), LessThanOrEqual(period_date" in plan


def test_results_do_not_depend_on_session_time_zone(spark, sf):
    from compare import spark_rows
    before = spark.conf.get("spark.sql.session.timeZone")
    a = spark_rows(jobs.credit_balance_as_of(spark, sf)), spark_rows(jobs.overdue_days(spark, sf))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        b = spark_rows(jobs.credit_balance_as_of(spark, sf)), spark_rows(jobs.overdue_days(spark, sf))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert a == b


def test_archived_bodies_hold_every_invoice_of_their_statement(spark, sf):
    arch = jobs.statement_archive(spark, sf)
    rows = jobs.statement_invoice_rows(spark, sf).select("customer_name", "company_no", "invoice_no")
    keys = ["customer_name", "company_no"]
    j = rows.join(arch, [rows[k].eqNullSafe(arch[k]) for k in keys])
    assert j.where(~F.col("html").contains(F.col("invoice_no"))).count() == 0
    assert arch.where(F.length("html") == 0).count() == 0
    positions = jobs.statement_invoice_rows(spark, sf).groupBy(*keys).agg(
        F.max("position").alias("m"), F.count("*").alias("n"))
    assert positions.where(F.col("m") != F.col("n")).count() == 0


def test_statement_pages_keep_every_invoice_in_order(spark, sf):
    from receivables.operators.statements import statement_groups
    from receivables.plans.reminders import overdue_days_report
    from receivables.sources.ledger import Ledger
    days = overdue_days_report(Ledger.of(spark, sf), jobs.SETTINGS.as_of, jobs.SETTINGS.rules)
    from compare import spark_rows
    assert spark_rows(statement_groups(days, page_size=3)) == spark_rows(statement_groups(days))
