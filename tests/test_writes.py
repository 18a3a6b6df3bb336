"""Writes: committed versions, partition replacement, resumable runs and the stream."""

import math
import os
import uuid
from dataclasses import replace
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from receivables import jobs
from receivables.operators import statements as st
from receivables.operators.balances import exclude_voided, open_amounts
from receivables.plans import reminders as rem
from receivables.plans.aging import aging_series, publish_aging
from receivables.plans.overdue import REPORTED, attach_customer_po, open_lines
from receivables.session import shared_dir
from receivables.sources import tables
from receivables.sources.ledger import Ledger, SchemaMismatch, read_table
from receivables.sources.snapshot import current_snapshot, load_snapshot
from receivables.streaming import payments as stream


@pytest.fixture()
def root(spark):
    return f"{shared_dir(spark)}/receivables-tests/{uuid.uuid4().hex}"


@pytest.fixture(scope="module")
def small(data_dir):
    return f"{data_dir}/sf0.001"


def test_report_versions_are_read_newest_committed(spark, root):
    a = spark.range(3)
    tables.write_version(spark, a, "t", root)
    tables.write_version(spark, spark.range(5), "t", root)
    assert tables.read_latest(spark, "t", root=root).count() == 5


def test_snapshot_replaces_whole_and_trims_keys(spark, small, root):
    stats = {r.table_name: r for r in load_snapshot(spark, small, root).collect()}
    assert all(r.rows_read == r.rows_written for r in stats.values()) and len(stats) == 12
    first = current_snapshot(spark, root)
    load_snapshot(spark, small, root)
    second = current_snapshot(spark, root)
    assert second != first
    snap = Ledger.of(spark, second)
    assert snap.invoices.where(F.col("acctno").endswith(" ")).count() == 0
    raw = read_table(spark, small, "ar_invoices")
    assert snap.invoices.count() == raw.count()


def test_snapshot_with_a_bad_table_writes_nothing(spark, small, root, tmp_path):
    bad = tmp_path / "ledger"
    for t in ("ar_invoices", "ar_payments"):
        read_table(spark, small, t).write.parquet(str(bad / f"{t}.parquet"))
    spark.createDataFrame([("x",)], "doc_no string").write.parquet(str(bad / "cheque_lines.parquet"))
    with pytest.raises(SchemaMismatch):
        load_snapshot(spark, str(bad), root, names=("ar_invoices", "ar_payments", "cheque_lines"))
    assert current_snapshot(spark, root) is None


def test_aging_history_replaces_only_its_instant(spark, small, root):
    path = f"{root}/history"
    later = "2024-06-30 12:00:00"
    earlier = "2024-05-31 12:00:00"
    s = jobs.SETTINGS
    led = Ledger.of(spark, small)
    from receivables.plans.aging import aging_detail
    publish_aging(spark, aging_detail(led, earlier, s.rules), path, earlier)
    once = spark_rows(publish_aging(spark, aging_detail(led, later, s.rules), path, later))
    twice = spark_rows(publish_aging(spark, aging_detail(led, later, s.rules), path, later))
    assert once == twice == spark_rows(aging_detail(led, later, s.rules))
    report = aging_detail(led, earlier, s.rules)
    assert tables.read_partitions(spark, path, report.schema, "as_of_day", earlier).count() == report.count()
    # A rerun that fails while it writes leaves the rows of the run before.
    broken = report.withColumn("subc", F.when(F.col("oa") > 0, F.raise_error(F.lit("stopped for the test"))).otherwise(F.col("subc")))
    with pytest.raises(Exception, match="stopped for the test"):
        publish_aging(spark, broken, path, earlier)
    both = tables.read_partitions(spark, path, report.schema, "as_of_day")
    assert both.count() == report.count() + sum(once.values()) and both.select("as_of_day").distinct().count() == 2


def test_interrupted_run_resumes_without_loss_or_repeats(spark, small, root, monkeypatch):
    s = jobs.SETTINGS
    led = Ledger.of(spark, small)
    label = "2024-06-30 (prod 1)"
    with monkeypatch.context() as m:
        m.setattr(rem, "outbox_rows", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            rem.reminder_run(spark, led, s, "prod", label, root=root)
    first = rem.reminder_run(spark, led, s, "prod", label, root=root)
    keys = ["run_label", "customer_name", "company_no"]
    assert 0 < first.outbox.count() == first.outbox.select(*keys).distinct().count()
    # Receipts made up for the test: they change no log, and a restart keeps what they say.
    log = spark_rows(first.log)
    assert spark_rows(rem.delivery_log(spark, led, label, root)) == log
    receipts = first.log.where("status = 'PENDING'").select(*keys, F.lit(True).alias("delivered"), F.lit("2024-06-30 10:00:00").alias("received_at"))
    late = receipts.limit(3).withColumns({"delivered": F.lit(False), "received_at": F.lit("2024-06-30 11:00:00")})
    for sent in (late, receipts, receipts):
        rem.add_receipts(spark, led, label, sent, root)
    with monkeypatch.context() as m:
        m.setattr(rem, "reminder_statements", lambda *a, **k: 1 / 0)  # the committed ones are not made again
        again = rem.reminder_run(spark, led, s, "prod", label, root=root)
    assert spark_rows(again.log) == log and spark_rows(again.outbox) == spark_rows(first.outbox)
    outcomes = {r.status: r["count"] for r in rem.delivery_log(spark, led, label, root).groupBy("status").count().collect()}
    assert outcomes["FAILED"] == 3 and outcomes["SUCCESS"] == first.outbox.count() - 3 and "PENDING" not in outcomes
    with pytest.raises(ValueError, match="other settings"):
        rem.reminder_run(spark, led, replace(s, run_time="10:00:00"), "prod", label, root=root)
    part = led.replace(ar_invoices=led.invoices.where("companyno = 1"))
    with pytest.raises(ValueError, match="name"):
        rem.reminder_run(spark, part, s, "prod", label, root=root)


def columns_written(monkeypatch):
    """The columns of each intermediate table written from now on."""
    columns, write = {}, tables.materialize

    def noted(df, name, *a):
        columns[name] = set(df.columns)
        return write(df, name, *a)

    monkeypatch.setattr(tables, "materialize", noted)
    return columns


def test_statements_write_only_columns_they_need(spark, small, monkeypatch):
    written, s = columns_written(monkeypatch), jobs.SETTINGS
    full = rem.reminder_statements(Ledger.of(spark, small), s.as_of, s.rules, s.routing, with_rows=True)
    assert "invoice_rows" in full.columns
    assert written["open_lines"] == set(REPORTED)
    assert written["statement_rows"] == {*st.GROUP, *st.INVOICE_FIELDS, "acctno"}
    assert written["ranged_rows"] == {*st.GROUP, *st.INVOICE_FIELDS, "_pid"}


def shuffles(df, of):
    """How often the plan of ``df`` shuffles rows that carry the column ``of``, if nothing is broadcast."""
    spark = df.sparkSession
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        count, plan = 0, df.select("*")._jdf.queryExecution().executedPlan()
        nodes = [plan.initialPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan]
        while nodes:
            node = nodes.pop()
            names = [a.name() for a in (node.output().apply(i) for i in range(node.output().size()))]
            count += node.nodeName() == "Exchange" and of in names
            nodes += [node.children().apply(i) for i in range(node.children().size())]
        return count
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_invoice_rows_are_shuffled_once_to_be_rendered_and_once_to_be_joined(spark):
    keys = [(None, None), (None, 1), ("A", None), ("A", 1)]
    lines = [(*k, f"{k[0]}{k[1]}-{i:04}", i) for k in keys for i in range(700 if k == ("A", 1) else 3)]
    days = spark.createDataFrame(lines, "customer_name string, company_no int, invoice_no string, days_overdue int").select(
        "*", *[F.lit(None).cast(t).alias(c) for c, t in (
            ("customer_po", "string"), ("document_date", "timestamp_ntz"), ("due_date", "timestamp_ntz"),
            ("converted_invoice_total", "decimal(19,2)"), ("coa", "decimal(19,2)"), ("currency", "string"))])
    full = rem.with_invoice_rows(days.select(*st.GROUP).distinct(), days)
    for r in full.withColumn("numbers", F.regexp_extract_all("invoice_rows", F.lit("'invoice_no'>([^<]*)<"))).collect():
        assert r.numbers == [n for name, company, n, _ in lines if (name, company) == (r.customer_name, r.company_no)]
    assert full.count() == 4
    assert shuffles(full, "invoice_no") == 1 and shuffles(full, "invoice_rows") == 0 and shuffles(full, "_p") == 0


def test_lines_get_headers_where_their_cheques_left_them(spark):
    table = lambda rows, schema: spark.createDataFrame(rows, schema)
    lines = table([("1", "7", 5), ("2", " 7", 5), ("3", "8", 5), ("4", "9", 5)], "doc_no string, user_doc string, doc_total int").withColumn("c_doc_total", F.col("doc_total"))
    ledger = SimpleNamespace(headers=table([("h1", "7  "), ("h2", " 7"), ("h3", "8"), ("h4", "8")], "doc_no string, user_doc string"),
                             orders=table([("h1", "P1"), ("h2", "P2"), ("h3", "P3")], "doc_no string, cust_po string"))
    totals = table([("7", 1, 1)], "invoice_no string, total_paid int, c_total_paid int")
    billed = attach_customer_po(open_amounts(lines, totals), ledger)
    assert sorted((r.doc_no, r.cust_po or "") for r in billed.collect()) == [("1", "P1"), ("2", "P2"), ("3", ""), ("3", "P3"), ("4", "")]
    # Once for the cheques and once for the purchase orders.
    assert shuffles(billed, "doc_total") == 2


def test_void_numbers_without_open_lines_are_not_written(spark, monkeypatch):
    ledger = spark.createDataFrame([("1", 21), ("1", 11), ("2", 21), ("3", 11)], "doc_no string, doc_status int")
    lines, kept = ledger.where("doc_status = 21"), []
    write = tables.materialize
    monkeypatch.setattr(tables, "materialize", lambda df, *a: kept.append(write(df, *a)) or kept[-1])
    assert [r.doc_no for r in exclude_voided(lines, ledger, written=lines).collect()] == ["2"]
    assert [r[0] for r in kept[0].collect()] == ["1"]
    unknown = ledger.unionByName(spark.createDataFrame([(None, 11)], ledger.schema))
    assert exclude_voided(lines, unknown, written=lines).count() == 0


def test_lines_are_joined_before_they_are_repeated_for_instants(spark, small, monkeypatch):
    written, instants = columns_written(monkeypatch), ["2024-05-31 12:00:00", "2024-06-30 12:00:00"]
    lines = open_lines(Ledger.of(spark, small), None, instants=instants).amounts
    plan = lines._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate explode") < plan.index("Join ")
    aging_series(Ledger.of(spark, small), instants)
    assert "open_balance" in written["aging_open_lines"] and not {"_cheques", "user_doc", "total_paid"} & written["aging_open_lines"]


def test_trials_without_addresses_write_nothing(spark, small, root):
    s = jobs.SETTINGS
    for routing in (replace(s.routing, safe_to=()), replace(s.routing, trial_targets=())):
        with pytest.raises(ValueError):
            rem.reminder_run(spark, Ledger.of(spark, small), replace(s, routing=routing), "trial-safe", "x", root=f"{root}/none")
    assert not os.path.exists(f"{root}/none")


def test_an_empty_report_replaces_its_partition(spark, root):
    df = spark.createDataFrame([("a b:1", 1)], "k string, v int")
    for rows in (df, df.limit(0)):
        tables.publish_partition(spark, df.select(F.lit("c").alias("k"), "v"), f"{root}/part", "k", "c")
        tables.publish_partition(spark, rows, f"{root}/part", "k", "a b:1")
        assert tables.read_partitions(spark, f"{root}/part", df.schema, "k", "a b:1").count() == rows.count()
    assert [tuple(r) for r in tables.read_partitions(spark, f"{root}/part", df.schema, "k").collect()] == [("c", 1)]


def test_stream_survives_restarts_and_counts_repeats(spark, small, root):
    pay = read_table(spark, small, "ar_payments")
    pay = pay.unionByName(pay.limit(20))
    src, work = f"{root}/incoming", f"{root}/work"
    wave = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(3))
    for w in range(3):
        pay.where(wave == w).coalesce(2).write.mode("append").parquet(src)
        stream.start_payment_totals(spark, src, work, jobs.SETTINGS.as_of, compact_every=4).awaitTermination()
    got = spark_rows(stream.current_totals(spark, work))
    read = stream._current_files(spark, work)
    assert len(tables.list_dirs(spark, f"{work}/updates")) == 6 and len(read) == 3 and min(read) == "batch-000000000003"
    from receivables.operators.balances import payment_totals
    assert got == spark_rows(payment_totals(pay, jobs.SETTINGS.as_of))


def test_quantiles_are_within_the_allowed_rank_error(spark, data_dir):
    d = f"{data_dir}/sf0.01"
    q = {r.company_no: r for r in jobs.overdue_days_quantiles(spark, d).collect()}
    days = {}
    for r in jobs.overdue_days(spark, d).select("company_no", "days_overdue").collect():
        days.setdefault(r.company_no, []).append(r.days_overdue)
    for c, values in days.items():
        values.sort()
        n = len(values)
        assert q[c].rows == n
        for p, v in ((0.5, q[c].p50_days), (0.9, q[c].p90_days)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n), (c, p)


def test_rendered_bodies_carry_name_count_total_and_contact(spark, data_dir):
    d = f"{data_dir}/sf0.01"
    r = jobs.rendered_statements(spark, d)
    bad = r.where(~F.col("html").contains(F.format_number("total_amount", 2))
                  | ~F.col("html").contains(F.col("contact_email"))
                  | ~F.col("html").contains(F.concat(F.lit(" "), F.col("invoice_count").cast("string"),
                                                     F.lit(" invoice"))))
    assert bad.count() == 0
    assert r.count() == jobs.reminder_statements(spark, d).count()


def test_compact_statement_totals_and_rows(spark, data_dir):
    d = f"{data_dir}/sf0.01"
    c = jobs.compact_statement(spark, d)
    assert c.where(F.col("subject").startswith("Overdue balance of ")).count() == c.count()
    total = c.agg(F.sum("total_balance")).first()[0]
    assert total == jobs.overdue_report(spark, d).agg(F.sum("coa")).first()[0]
    assert c.where(F.size(F.split("html", "<tr><td class='invoice_date'>")) - 1 != F.col("invoice_count")).count() == 0


def test_outbox_messages_follow_the_production_log(spark, data_dir):
    d = f"{data_dir}/sf0.01"
    out = jobs.outbox_messages(spark, d)
    log = jobs.reminder_run_prod(spark, d).where(F.col("status") == "PENDING")
    keys = ["customer_name", "company_no"]
    assert out.count() == log.count()
    j = out.join(log, [out[k].eqNullSafe(log[k]) for k in keys])
    assert j.count() == log.count()
    assert j.where(F.array_join(out["to"], ", ") != log["to"]).count() == 0
    assert j.where(F.array_join(out["cc"], ", ") != log["cc"]).count() == 0
    assert out.where(F.col("envelope") != F.concat("to", "cc")).count() == 0
    assert out.where(~F.col("from_header").rlike("^Accounts Receivable <[^<>]+>$")).count() == 0
    assert out.where(F.col("subject") != F.concat(
        F.lit("[REMINDER] Outstanding Invoices - "), F.col("customer_name"))).count() == 0
