"""Worked cases of the follow-up reports, with rows made up for the test."""

import random
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import accumulate

from ledger_rows import invoice, ledger, payment
from receivables import jobs
from receivables.operators import followup
from receivables.operators.ordered import carried_forward, running_total

REPORT = "company_no int, invoice_no string, currency string, customer_name string, coa decimal(19,2)"


def test_overdue_changes(spark):
    d = Decimal
    before = spark.createDataFrame([(1, "A", "EUR", "x", d(10)), (1, "B", None, "old", d(5)), (1, "C", "EUR", "x", d(7)), (1, "E", None, "x", d(1))], REPORT)
    now = spark.createDataFrame([(1, "A", "EUR", "z", d(3)), (1, "A", "EUR", "y", d(4)), (1, "D", "USD", "n", d(2)), (1, "C", "EUR", "x", d(9)), (1, "E", None, "x", d(1))], REPORT)
    got = {r.invoice_no: (r.customer_name, r.coa_before, r.coa_now, r.change) for r in followup.overdue_changes(before, now).collect()}
    assert got == {"A": ("y", 10, 7, "reduced"), "B": ("old", 5, None, "cleared"), "C": ("x", 7, 9, "increased"),
                   "D": ("n", None, 2, "new"), "E": ("x", 1, 1, "unchanged")}
    assert {r.change for r in followup.overdue_changes(now, now).collect()} == {"unchanged"}


def test_reminder_escalation(spark):
    at = lambda day, hour=9: datetime(2024, 6, day, hour)
    rows = [(1, "2024-06-02 (prod 1)", at(2), "A", 1, "SUCCESS", 10), (2, "2024-06-02 (trial 2)", at(2, 10), "A", 1, "SUCCESS", 11),
            (3, "2024-06-09 (prod 1)", at(9), "A", 1, "SUCCESS", 12), (4, "2024-06-09 (prod 1)", at(9), "A", 1, "SUCCESS", 13),
            (5, "2024-06-01 (prod 1)", at(1), "A", 1, "FAILED", 9), (6, "2024-06-16 (prod 1)", at(16), "A", 1, "FAILED", 14),
            (7, "2024-06-16 (trial-safe 1)", at(16), "B", 1, "SUCCESS", 5), (8, "2024-06-16 (prod 1)", at(16), "B", 1, "FAILED", 5),
            (9, "2024-06-30 (prod 1)", at(30, 12), "A", 1, "SUCCESS", 99), (10, "2024-06-09 (prod 1)", at(9), "C ", 1, "SUCCESS", 1)]
    log = spark.createDataFrame([(*r[:-1], Decimal(r[-1])) for r in rows], "log_id long, run_label string, logged_at timestamp_ntz, "
                                "customer_name string, company_no int, status string, total_amount decimal(19,2)")
    now = spark.createDataFrame([(n, 1, Decimal(20)) for n in "ABC"], "customer_name string, company_no int, total_amount decimal(19,2)")
    got = {r[0]: tuple(r[3:]) for r in followup.reminder_escalation(now, log, "2024-06-30 12:00:00").collect()}
    assert got == {"A": (2, at(2), at(9), 13, 1), "B": (0, None, None, None, 1), "C": (0, None, None, None, 0)}


def test_reports_run_over_a_ledger(spark, data_dir):
    folder = f"{data_dir}/odd"
    assert jobs.reminder_escalation(spark, folder).count() == jobs.reminder_statements(spark, folder).count()
    assert jobs.overdue_changes(spark, folder).where("change <> 'cleared'").count() == (
        jobs.overdue_report(spark, folder).select("company_no", "invoice_no", "currency").distinct().count())


def test_totals_and_values_run_on_across_partitions(spark):
    # One group holds most rows, so it spans many partitions.
    draw = random.Random(2)
    rows = [("hot" if i % 10 else draw.choice("ab"), i, draw.choice([None, 1, 2, 5]), draw.choice([None, None, None, i])) for i in range(2000)]
    draw.shuffle(rows)
    df = spark.createDataFrame(rows, "g string, at int, amount int, seen int").repartition(5)
    totals = {(r.g, r.at): r.total for r in running_total(df, ("g",), ("at",), "amount").collect()}
    filled = {(r.g, r.at): r.seen for r in carried_forward(df, ("g",), ("at",), ("seen",)).collect()}
    for g in ("hot", "a", "b"):
        own = sorted(r for r in rows if r[0] == g)
        assert [totals[g, r[1]] for r in own] == list(accumulate(r[2] or 0 for r in own))
        assert [filled[g, r[1]] for r in own] == list(accumulate((r[3] for r in own), lambda a, b: a if b is None else b))


CREDITS = "acctno string, doc_no string, line string, user_doc string, doc_date timestamp_ntz, open_balance decimal(19,2)"
DEBTS = "acctno string, company_no int, invoice_no string, due_date timestamp_ntz, oa decimal(19,2)"


def test_oldest_credit_pays_the_debt_due_first(spark):
    day = lambda n: datetime(2024, 1, 1) + timedelta(days=n)
    d = Decimal
    credits = [("A", "2", "1", "C2", day(5), d(-50)), ("A", "1", "1", "C1", day(1), d(-30)), ("A", "3", "1", "C3", day(9), d(4)),
               ("B", "4", "1", "C4", day(1), d(-10)), ("D", "5", "1", "C5", day(1), d(-5)), (None, "6", "1", "C6", day(1), d(-5))]
    debts = [("A ", 1, "X", day(3), d(20)), ("A", 1, "Y", day(2), d(15)), ("A", 1, "X", day(4), d(5)), ("A", 2, "X", day(8), d(100)),
             ("B", 1, "Z", day(1), d(10)), ("E", 1, "W", day(1), d(10)), ("B", 1, "Q", day(1), d(-3)), (None, 1, "V", day(1), d(5))]
    plan = followup.credit_application_plan(spark.createDataFrame(credits, CREDITS), spark.createDataFrame(debts, DEBTS))
    assert sorted((r.acctno, r.user_doc, r.company_no, r.invoice_no, r.due_date, r.applied) for r in plan.collect()) == [
        ("A", "C1", 1, "X", day(3), 15), ("A", "C1", 1, "Y", day(2), 15), ("A", "C2", 1, "X", day(3), 10), ("A", "C2", 2, "X", day(8), 40),
        ("B", "C4", 1, "Z", day(1), 10)]


def test_an_account_with_most_credits_and_debts_is_settled_whole(spark):
    draw, day = random.Random(5), lambda: datetime(2024, 1, 1) + timedelta(days=draw.randrange(300))
    account = lambda: "HOT" if draw.random() < 0.8 else draw.choice(["A", "B"])
    credits = [(account(), str(i), "1", f"C{i}", day(), Decimal(-draw.randint(1, 900)) / 100) for i in range(1500)]
    debts = [(account(), 1, f"X{i}", day(), Decimal(draw.randint(1, 900)) / 100) for i in range(1400)]
    plan = followup.credit_application_plan(spark.createDataFrame(credits, CREDITS), spark.createDataFrame(debts, DEBTS)).collect()
    given, taken, settled = {}, {}, {}
    for r in plan:
        for sums, key in ((given, r.user_doc), (taken, r.invoice_no), (settled, r.acctno)):
            sums[key] = sums.get(key, 0) + r.applied
    assert all(given.get(c[3], 0) <= -c[5] for c in credits) and all(taken.get(x[2], 0) <= x[4] for x in debts)
    assert settled == {a: min(-sum(c[5] for c in credits if c[0] == a), sum(x[4] for x in debts if x[0] == a)) for a in ("HOT", "A", "B")}


def test_payments_in_the_week_after_a_reminder(spark):
    at = lambda text: datetime.fromisoformat(f"2024-06-{text}")
    log = [("2024-06-02 (prod 1)", at("02 09:00"), "ACME", 1, "SUCCESS"), ("2024-06-02 (prod 1)", at("02 10:00"), "ACME", 1, "SUCCESS"),
           ("2024-06-02 (prod 1)", at("02 09:00"), "LATE", 1, "SUCCESS"), ("2024-06-02 (prod 1)", at("02 09:00"), None, 1, "SUCCESS"),
           ("2024-06-08 (trial 2)", at("08 09:00"), "ACME", 1, "SUCCESS"), ("2024-06-08 (test 1)", at("08 09:00"), "ACME", 1, "SUCCESS"),
           ("2024-06-09 (prod 1)", at("09 09:00"), "ACME", 1, "FAILED"), ("2024-06-16 (prod x)", at("16 09:00"), "ACME", 1, "SUCCESS")]
    # Two lines and a padded number reach document 7; a payment counts once all the same.
    lines = [invoice(name="ACME"), invoice(name="ACME", line="2", doc_no="7 "), invoice(name="ACME", doc_no="8", inv_due=at("05 00:00")),
             invoice(name="LATE", doc_no="9", doc_total=Decimal(-5)), invoice(name=None, doc_no="7")]
    pay = lambda amount, when, **kw: payment(amount=Decimal(amount), period_date=when, **kw)
    payments = [pay(1, at("02 09:00")), pay(2, at("02 09:00:01"), pay_doc_no=" 7"), pay(4, at("09 09:00")), pay(4, at("09 09:00")), pay(8, at("09 09:00:01")),
                pay(16, at("03 00:00"), doc_status=11), pay(32, at("03 00:00"), doc_status=None), pay(-64, at("03 00:00")), pay(128, at("06 00:00"), pay_doc_no="8"),
                pay(256, at("09 00:00"), pay_doc_no="8", pay_doc_category="iv "), pay(512, at("03 00:00"), pay_doc_no="9"), pay(1024, None)]
    held = ledger(spark, ar_invoices=lines, ar_payments=payments)
    runs = spark.createDataFrame(log, "run_label string, logged_at timestamp_ntz, customer_name string, company_no int, status string")
    got = {r.run_label: tuple(r)[1:] for r in followup.reminder_response(runs, held.invoices, held.payments).collect()}
    assert got == {"2024-06-02 (prod 1)": (3, 1, 10), "2024-06-08 (trial 2)": (1, 1, 4 + 4 + 8 + 256)}
