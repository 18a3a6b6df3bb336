"""Account statements, linked accounts, loss allowances, late payers and run labels, over rows made up for the tests."""

import random
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from decimal import Decimal

from ledger_rows import AS_OF, d, invoice, ledger, payment, ts
from receivables import jobs
from receivables.operators import activity, linked, outlook
from receivables.operators.documents import billed_documents, with_settlement
from receivables.plans.reminders import claim_run_label
from receivables.sources.tables import new_version

EVENTS = "acctno string, doc_no string, change_date timestamp_ntz, change_amount decimal(19,4)"
LINKS = "a string, b string"


def test_account_activity(spark):
    june = ts("2024-06-05 09:00")
    lines = [invoice(), invoice(line="2", doc_date=june, doc_total=d(40)), invoice(line="2", doc_date=june, doc_total=d(40)),
             invoice(acctno="B", doc_date=june, line="3", doc_total=d(5)), invoice(acctno="C", doc_no="8", doc_status=11),
             invoice(acctno="D", doc_no="9", doc_total=d(0))]
    payments = [payment(amount=d(30), period_date=ts("2024-05-31 23:59")), payment(pay_doc_no=" 7", pay_doc_category="iv", amount=d(10), period_date=june),
                payment(amount=d(1), period_date=ts("2024-06-30 12:00:01")), payment(amount=d(2), period_date=None), payment(amount=d(4), doc_status=13)]
    events = spark.createDataFrame([("A1", "7", june, d(3)), ("A1", "7", june, d(0)), ("B", "8", june, d(3))], EVENTS)
    held = ledger(spark, ar_invoices=lines, ar_payments=payments)
    rows = activity.account_activity(held.invoices, held.payments, events, "2024-06-01", AS_OF).collect()
    first, day = date(2024, 6, 1), june.date()
    assert sorted(map(tuple, rows)) == sorted([
        ("A1", first, "opening", "", 70, 70), ("A1", day, "credit use", "7", 3, 73), ("A1", day, "document", "7", 40, 113), ("A1", day, "payment", "7", -10, 103),
        ("B", first, "opening", "", -30, -30), ("B", day, "document", "7", 5, -25), ("B", day, "payment", "7", -10, -35)])


def test_loss_allowance(spark):
    old, new = ts("2023-06-10 10:00"), ts("2024-06-10 10:00")
    lines = [invoice(post_gl_date=old), invoice(doc_no="8", post_gl_date=old), invoice(doc_no="9", post_gl_date=new, doc_total=d(50)),
             invoice(doc_no="10", post_gl_date=None), invoice(doc_no="11", post_gl_date=old, companyno=2)]
    payments = [payment(amount=d(60), period_date=ts("2023-06-20 00:00")), payment(amount=d(-20), period_date=ts("2024-01-01 00:00")),
                payment(pay_doc_no="8", amount=d(500)), payment(pay_doc_no="11", amount=d(100), period_date=ts("2023-06-11 00:00"))]
    held = ledger(spark, ar_invoices=lines, ar_payments=payments)
    got = {(r.company_no, r.band): tuple(r)[2:] for r in outlook.loss_allowance(held.invoices, held.payments, "2023-06-30 12:00:00", AS_OF).collect()}
    # Of 40 + 100 unpaid then, 40 still are: a debt that grew again counts with its old amount.
    assert got == {(1, "0-30"): (140, 40, 40 / 140, 50, 40 / 140 * 50), (1, "over 360"): (0, 0, None, 60, None)}


def test_share_still_owed_counts_documents_while_they_are_watched(spark):
    stays = [(1, True), (1, False), (2, True), (4, False), (4, True)]
    owed = outlook.still_owed_by_age(spark.createDataFrame([(True, *s) for s in stays], "kind boolean, days int, settled boolean")).first().owed
    assert [round(x, 9) for x in owed] == [1, 0.8, round(0.8 * 2 / 3, 9), round(0.8 * 2 / 3, 9), round(0.8 / 3, 9)]


def test_late_payers_are_told_apart(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    risk = jobs.late_payment_risk(spark, folder)
    held = jobs._ledger(spark, folder)
    in_the_end = with_settlement(billed_documents(held.invoices), held.payments, "2999-01-01 00:00:00").selectExpr(
        "acctno", "number AS doc_no", "category AS doc_category", "doc_status", "coalesce(to_date(settled_at) > to_date(due), true) AS late")
    judged = [(r.p_late, r.late) for r in risk.join(in_the_end, ["acctno", "doc_no", "doc_category", "doc_status"]).collect()]
    assert len(judged) == risk.count() >= 2000 and all(0 <= p <= 1 for p, _ in judged)
    late, punctual = ([p for p, l in judged if l == x] for x in (True, False))
    ahead = sum((a > b) + (a == b) / 2 for a in late for b in punctual) / len(late) / len(punctual)
    assert ahead >= 0.68
    assert abs(sum(p for p, _ in judged) / len(judged) - len(late) / len(judged)) < 0.03


def test_late_payment_risk_ignores_the_future(spark):
    lines = [invoice(doc_no=str(i), inv_due=ts("2024-07-20 00:00")) for i in range(4)] + [invoice(doc_no="later", doc_date=ts("2024-07-01 00:00"))]
    known = [payment(pay_doc_no="0", amount=d(100))]
    risk = lambda payments: sorted(map(tuple, outlook.late_payment_risk((h := ledger(spark, ar_invoices=lines, ar_payments=payments)).invoices, h.payments, AS_OF).collect()))
    assert len(risk(known)) == 3
    assert risk(known) == risk([*known, payment(pay_doc_no="1", amount=d(100), period_date=ts("2024-07-02 00:00"))])


def _groups(nodes, links):
    """The sets of connected nodes, found by joining sets link by link."""
    of = {n: {n} for n in nodes}
    for a, b in links:
        if of[a] is not of[b]:
            of[a] |= of[b]
            for n in of[b]:
                of[n] = of[a]
    return of


def test_chains_stars_and_random_links_are_followed_to_their_ends(spark):
    draw = random.Random(3)
    chain = [(f"c{i:04}", f"c{i + 1:04}") for i in range(700)]
    star = [("s", f"s{i}") for i in range(500)]
    loose = [(f"r{draw.randrange(900)}", f"r{draw.randrange(900)}") for _ in range(450)]
    links = [l for l in chain + star + loose if l[0] != l[1]]
    found = {}
    for r in linked.linked_groups(spark.createDataFrame(links, LINKS)).collect():
        found.setdefault(r.group, set()).add(r.node)
    want = _groups({n for l in links for n in l}, links)
    assert {frozenset(s) for s in found.values()} == {frozenset(s) for s in want.values()}
    assert linked.linked_groups(spark.createDataFrame([], LINKS)).count() == 0


def test_linked_accounts(spark):
    lines = [invoice(acctno="A ", name="Acme"), invoice(acctno="B", name=" ACME\t"), invoice(acctno="C", name=None), invoice(acctno="E", name=" "), invoice(acctno="F", name=" ")]
    contacts = [dict(contact_id=i, acctno=a, email=e) for i, (a, e) in enumerate(
        [("B", "x@example.org; Y@example.org"), ("D", "y@example.org ,"), ("C", None), ("E", ";"), ("F", " ; "), ("G", "acme")])]
    held = ledger(spark, ar_invoices=lines, contacts=contacts)
    overdue = spark.createDataFrame([("A ", d(5)), ("A ", d(5)), ("D", d(1)), ("C", d(2))], "acctno string, oa decimal(19,2)")
    got = {r.acctno: tuple(r)[1:] for r in linked.linked_accounts(held.invoices, held.contacts, overdue).collect()}
    assert got == {"A": ("A", 3, 10, 11), "B": ("A", 3, 0, 11), "D": ("A", 3, 1, 11), "C": ("C", 1, 2, 2),
                   "E": ("E", 1, 0, 0), "F": ("F", 1, 0, 0), "G": ("G", 1, 0, 0)}


def _labels(spark, *labels):
    return spark.createDataFrame([(l,) for l in labels], "run_label string")


def test_runs_that_start_together_claim_different_labels(spark):
    past, held = _labels(spark, "2024-06-23 (test 2)"), ledger(spark).replace(name=f"claims-{new_version()}")
    claim = lambda resume=None: claim_run_label(spark, held, past, "2024-06-23", "test", resume)
    with ThreadPoolExecutor(8) as together:
        labels = list(together.map(lambda _: claim(), range(40)))
    assert sorted(labels) == sorted(f"2024-06-23 (test {n})" for n in (1, *range(3, 42)))
    assert claim(labels[5]) == labels[5] and claim() == "2024-06-23 (test 42)"
