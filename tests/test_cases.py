"""Hand-worked cases: boundaries, NULLs and the ledger's comparison rules.

All ledgers here are small and made up for the test; names and addresses are
invented.
"""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledger_rows import AS_OF, cheque, d, header, invoice, ledger, payment, ts
from receivables import jobs
from receivables.config import Rules
from receivables.operators import contacts as ct
from receivables.operators import render as rd
from receivables.operators import statements as st
from receivables.plans import overdue as po
from receivables.plans.overdue_sql import overdue_invoices_sql
from receivables.sources.ledger import Ledger, read_table

RULES = Rules(excluded_companies=(3, 7), intercompany_patterns=("INTRA GROUP",))


def balances(spark, invoices, payments):
    led = ledger(spark, ar_invoices=invoices, ar_payments=payments)
    return po.open_lines(led, AS_OF, RULES).balances


def test_payments_after_as_of_or_undated_do_not_count(spark):
    b = balances(spark, [invoice()], [
        payment(amount=d(30), period_date=ts("2024-06-01 00:00")),
        payment(amount=d(20), period_date=ts("2024-07-01 00:00")),
        payment(amount=d(5), period_date=None)])
    assert [r.open_balance for r in b.collect()] == [Decimal("70.0000")]


def test_payment_counts_only_with_the_same_status(spark):
    b = balances(spark, [invoice(doc_status=21)], [payment(amount=d(100), doc_status=13)])
    assert [r.open_balance for r in b.collect()] == [Decimal("100.0000")]


def test_leading_blank_payment_numbers_form_their_own_group(spark):
    b = balances(spark, [invoice()], [payment(amount=d(10), pay_doc_no="7"),
                                      payment(amount=d(20), pay_doc_no=" 7")])
    assert sorted(r.open_balance for r in b.collect()) == [Decimal("80.0000"), Decimal("90.0000")]


def test_lookup_of_numbers_ignores_the_report_filters(spark):
    # Not overdue, an affiliate and a void line: all are looked up; companies left out do not even share cheques.
    lines = [invoice(user_doc="X1 ", inv_due=ts("2025-01-01 00:00"), name="INTRA GROUP LTD"), invoice(user_doc="X1", companyno=3), invoice(user_doc="X2", doc_no="8"),
             invoice(user_doc="X3", doc_no="9"), invoice(user_doc="X1", doc_no="7", line="2", doc_status=11, updated_dte=ts("2024-01-01 00:00"))]
    led = ledger(spark, ar_invoices=lines, ar_payments=[payment(amount=d(100), pay_doc_no="9")], invoice_headers=[header()],
                 cheque_lines=[cheque(amount=d(30), c_amount=d(20))], invoice_orders=[{"doc_no": "H7", "cust_po": " P1"}])
    found = po.invoice_lookup(led, AS_OF, ("X1", "X3"), RULES).collect()
    assert [(r.company_no, r.invoice_no, r.open_balance, r.oa, r.coa, r.customer_po) for r in found] == [(1, "X1", 100, 70, 80, "P1")]


def test_void_payment_adds_its_original_amount(spark):
    b = balances(spark, [invoice(doc_status=11, updated_dte=ts("2024-08-01 00:00"))],
                 [payment(doc_status=11, amount=d(99), orig_netamount=d(40))])
    assert [r.open_balance for r in b.collect()] == [Decimal("60.0000")]


def test_open_amount_comes_from_cheques_not_payments(spark):
    led = ledger(spark, ar_invoices=[invoice()], ar_payments=[payment(amount=d(30))],
                 invoice_headers=[header()], cheque_lines=[cheque(amount=d(45), c_amount=d(45))])
    r = po.open_lines(led, AS_OF, RULES).amounts.collect()[0]
    assert (r.open_balance, r.oa) == (Decimal("70.0000"), Decimal("55.00"))


def test_cheques_count_once_per_open_line_sharing_the_number(spark):
    led = ledger(spark, ar_invoices=[invoice(line="1"), invoice(line="2")],
                 invoice_headers=[header()], cheque_lines=[cheque(amount=d(30), c_amount=d(30))])
    lines = po.open_lines(led, AS_OF, RULES)
    assert lines.cheques.collect()[0].total_paid == Decimal("60.0000")
    assert [r.oa for r in lines.amounts.collect()] == [Decimal("40.00")] * 2


def test_cheque_lines_of_other_kinds_or_later_dates_are_ignored(spark):
    led = ledger(spark, ar_invoices=[invoice()], invoice_headers=[header()], cheque_lines=[
        cheque(amount=d(1), doc_type="AP"), cheque(amount=d(2), pay_doc_category="CM"),
        cheque(amount=d(4), pay_apply=ts("2024-07-01 00:00")), cheque(amount=d(8), doc_type="ar ")])
    assert po.open_lines(led, AS_OF, RULES).cheques.collect()[0].total_paid == Decimal("8.0000")


def test_sub_cent_balance_is_open_for_overdue_but_closed_for_aging(spark):
    led = ledger(spark, ar_invoices=[invoice(doc_total=d("0.004"), c_doc_total=d("0.004"))])
    assert po.open_lines(led, AS_OF, RULES).open_rows.count() == 1
    assert po.open_lines(led, AS_OF, RULES, round_first=True).open_rows.count() == 0


def test_converted_state_decides_with_the_converted_balance(spark):
    led = ledger(spark, ar_invoices=[invoice(arap_curency_state=1, c_doc_total=d(0))])
    assert po.open_lines(led, AS_OF, RULES).open_rows.count() == 0


def test_null_state_status_or_invoice_date_drop_the_line(spark):
    led = ledger(spark, ar_invoices=[invoice(arap_curency_state=None), invoice(doc_status=None),
                                     invoice(inv_date=None), invoice(doc_status=11)])
    assert po.open_lines(led, AS_OF, RULES).open_rows.count() == 0


def report(spark, invoices, **tables):
    led = ledger(spark, ar_invoices=invoices, **tables)
    return po.overdue_invoices(led, AS_OF, RULES)


def test_threshold_is_on_the_rounded_converted_open_amount(spark):
    rows = report(spark, [invoice(doc_no="1", user_doc="A", c_doc_total=d("0.994")),
                          invoice(doc_no="2", user_doc="B", c_doc_total=d("0.995"))]).collect()
    assert [(r.invoice_no, r.coa) for r in rows] == [("B", Decimal("1.00"))]


def test_due_date_compares_calendar_dates(spark):
    r = report(spark, [invoice(doc_no="1", user_doc="A", inv_due=ts("2024-06-30 00:00")),
                       invoice(doc_no="2", user_doc="B", inv_due=ts("2024-06-29 23:59"))])
    assert [x.invoice_no for x in r.collect()] == ["B"]
    from receivables.operators.overdue import days_overdue
    assert [x.days_overdue for x in days_overdue(r, AS_OF).collect()] == [1]


def test_null_name_intercompany_and_excluded_or_null_company_are_dropped(spark):
    rows = report(spark, [invoice(doc_no="1", name=None), invoice(doc_no="2", name="intra group 5"),
                          invoice(doc_no="3", companyno=None), invoice(doc_no="4", companyno=7),
                          invoice(doc_no="5", user_doc="OK")]).collect()
    assert [r.invoice_no for r in rows] == ["OK"]


def test_any_void_line_of_the_document_drops_it(spark):
    rows = report(spark, [invoice(doc_no="1", user_doc="A"),
                          invoice(doc_no="1", line="2", doc_status=11, user_doc="A"),
                          invoice(doc_no="2", user_doc="B"),
                          invoice(doc_no="3", user_doc="C"), invoice(doc_no="3 ", doc_status=None)])
    assert [r.invoice_no for r in rows.collect()] == ["B"]


def test_void_line_without_number_empties_the_report(spark):
    assert report(spark, [invoice(), invoice(doc_no=None, doc_status=11)]).count() == 0


def test_one_purchase_order_per_document_the_greatest_trimmed(spark):
    rows = report(spark, [invoice()], invoice_headers=[header()], invoice_orders=[
        {"doc_no": "H7", "cust_po": " PO10 "}, {"doc_no": "H7 ", "cust_po": "PO9"},
        {"doc_no": "H7", "cust_po": None}]).collect()
    assert [r.customer_po for r in rows] == ["PO9"]


def credits_ledger(spark, total=-100, void=0, updated=None, refunds=(), cheques=()):
    credit = dict(acctno="A1", doc_no="CM1", line="1", user_doc="C1", doc_date=ts("2024-01-01 00:00"),
                  doc_total=d(total), c_doc_total=d(total), void_total=d(void), c_void_total=d(void),
                  updated_dte=updated)
    chq = [dict(check_no=f"K{i}", acctno="A1", crdt_doc_no="CM1", crdt_line="1", check_date=t,
                applied=d(a), c_applied=d(a)) for i, (a, t) in enumerate(cheques)]
    ref = [dict(acctno="A1", doc_no="CM1 ", line=" 1", user_doc="C1", ar_ap="ap", doc_date=t,
                doc_total=d(a), c_doc_total=d(a)) for a, t in refunds]
    return ledger(spark, credit_docs=[credit], cheque_headers=chq, ar_ap_entries=ref)


def credit_balance(spark, **kw):
    from receivables.plans.aging import credit_history
    rows = credit_history(credits_ledger(spark, **kw), AS_OF).balances.collect()
    return [r.open_balance for r in rows]


def test_credit_balance_reads_the_history_around_the_instant(spark):
    assert credit_balance(spark, cheques=[(30, ts("2024-06-01 00:00")),
                                          (50, ts("2024-07-10 00:00"))]) == [Decimal("-70.00")]


def test_fully_applied_credit_is_closed_and_later_application_is_ignored(spark):
    assert credit_balance(spark, cheques=[(100, ts("2024-06-01 00:00"))]) == []
    assert credit_balance(spark, cheques=[(100, ts("2024-07-10 00:00"))]) == [Decimal("-100.00")]


def test_credit_without_cheque_or_date_keeps_its_total(spark):
    assert credit_balance(spark) == [Decimal("-100.00")]


def test_credit_with_null_void_total_is_dropped(spark):
    assert credit_balance(spark, void=None) == []


def test_refunds_match_on_trimmed_keys_and_code_case(spark):
    assert credit_balance(spark, refunds=[(40, ts("2024-05-01 00:00"))]) == [Decimal("-60.00")]


def test_floor_materiality_is_lopsided(spark):
    from receivables.plans.aging import aging_detail
    led = ledger(spark, ar_invoices=[
        invoice(doc_no="1", user_doc="A", doc_total=d("0.99"), c_doc_total=d("0.99")),
        invoice(doc_no="2", user_doc="B", doc_total=d("1.00"), c_doc_total=d("1.00"))],
        invoice_headers=[header(user_doc="A", doc_no="HA"), header(user_doc="B", doc_no="HB")])
    assert [r.invoice_no for r in aging_detail(led, AS_OF, RULES).collect()] == ["B"]


def test_aging_drops_numbers_with_leading_blanks(spark):
    from receivables.plans.aging import aging_detail
    led = ledger(spark, ar_invoices=[invoice(doc_no="1", user_doc=" X1"),
                                     invoice(doc_no="2", user_doc="X2 ")])
    assert [r.invoice_no for r in aging_detail(led, AS_OF, RULES).collect()] == ["X2"]


def test_contact_roles_from_codes(spark):
    rows = [(i, "A1", code, "AVA", "320 ", f"c{i}@example.test")
            for i, code in enumerate(["SA10", "SA25", "SA01", "SA02", "sa11,SA25"])]
    df = spark.createDataFrame(rows, "contact_id long, acctno string, ccode string, division string, depart string, email string")
    got = sorted((r.contact_id, r.role) for r in ct.contact_roles(df).collect())
    assert got == [(0, "to"), (1, "cc"), (2, "cc"), (2, "from"), (4, "cc"), (4, "to")]


def test_address_book_keeps_first_spelling_and_order(spark):
    df = spark.createDataFrame(
        [(1, "A1", "SA10", "AVA", "320", " A@x.test; b@x.test;"),
         (2, "A1", "SA10", "AVA", "320", "a@x.test, c@x.test")],
        "contact_id long, acctno string, ccode string, division string, depart string, email string")
    book = ct.address_book(ct.contact_roles(df)).collect()
    assert [(r.role, r.emails) for r in book] == [("to", ["A@x.test", "b@x.test", "c@x.test"])]


def test_merge_cc_ignores_case_against_the_global_list(spark):
    df = spark.createDataFrame([(["g@x.test", "c@x.test"],)], "cc array<string>")
    assert df.select(st.merge_cc(["G@x.test"], F.col("cc"))).first()[0] == ["G@x.test", "c@x.test"]


def test_display_values_are_formatted_and_escaped(spark):
    item = spark.createDataFrame(
        [("A&B", "X1", ts("2024-03-05 10:00"), ts("2024-04-05 10:00"), d("1234.5"), d("-12"), "USD", 3),
         (None, "X2", None, None, None, None, None, None)],
        "customer_po string, invoice_no string, document_date timestamp_ntz, due_date timestamp_ntz, "
        "converted_invoice_total decimal(19,2), coa decimal(19,2), currency string, days_overdue int")
    v = rd.invoice_display(F.struct(*item.columns))
    rows = item.select(*[c.alias(k) for k, c in v.items()]).collect()
    assert (rows[0].po, rows[0].invoice_date, rows[0].invoice_amount, rows[0].open_balance) == \
        ("A&amp;B", "03/05/2024", "1,234.50", "-12.00")
    assert (rows[1].po, rows[1].invoice_date, rows[1].invoice_amount) == ("", "", "")


def test_template_is_filled_once(spark):
    df = spark.createDataFrame([("{{year}}",)], "name string")
    out = df.select(rd.fill_template("Hi {{customer_name}} {{year}} {{other}}",
                                     {"customer_name": F.col("name"), "year": F.lit("2024")})).first()[0]
    assert out == "Hi {{year}} 2024 {{other}}"


def test_statement_file_name(spark):
    df = spark.createDataFrame([("Café A/B Ltd.", 2), (None, None)], "customer_name string, company_no int")
    got = [r.file_name for r in rd.statement_file_name(df, "09:05:07").collect()]
    assert got == ["Café_A_B_Ltd__Com2_090507.html", "None_090507.html"]


def test_statement_pages_hold_every_invoice_once(spark, data_dir):
    d = f"{data_dir}/sf0.01"
    pages, lines = jobs.statement_pages(spark, d), jobs.statement_invoice_rows(spark, d)
    assert pages.agg(F.sum("invoice_count")).first()[0] == lines.count()
    assert pages.where("invoice_count > 50 OR last_position - first_position + 1 <> invoice_count OR first_position <> 50 * (page - 1) + 1").count() == 0
    assert pages.where(F.col("html").isNull() | (F.size(F.split("html", "<tr>")) - 1 != F.col("invoice_count"))).count() == 0
    assert pages.where("page = pages").count() == lines.select("customer_name", "company_no").distinct().count()


def test_missing_table_raises(spark, tmp_path):
    with pytest.raises(Exception):
        read_table(spark, str(tmp_path), "ar_invoices")


def test_table_with_wrong_type_is_rejected(spark, tmp_path):
    from receivables.sources.ledger import SchemaMismatch
    spark.createDataFrame([("1",)], "doc_no string").write.parquet(str(tmp_path / "invoice_lines.parquet"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, str(tmp_path), "invoice_lines")


def test_standardize_renames_only_absent_targets(spark):
    from receivables.sources.files import standardize_columns
    df = spark.createDataFrame([(1, 2, 3)], "`AcctNo` int, `ACCTNO` int, `C_OA` int")
    out = standardize_columns(df, {"acctno": ("ACCTNO", "AcctNo"), "coa": ("C_OA",)})
    assert out.columns == ["AcctNo", "acctno", "coa"]


def test_unknown_ledger_table_raises():
    with pytest.raises(KeyError):
        Ledger().table("ar_invoices")


def test_open_item_aliases_take_the_first_present_spelling(spark):
    from receivables.sources.files import OPEN_ITEM_ALIASES, standardize_columns
    df = spark.createDataFrame([(1, 2, 3, 4, 5)],
                               "`Customer Name` int, `Invoice #` int, `Outstanding` int, "
                               "`InvoiceDate` int, `Invoice Date` int")
    out = standardize_columns(df, OPEN_ITEM_ALIASES)
    assert out.columns == ["customer_name", "invoice_no", "balance", "document_date", "Invoice Date"]


def days_rows(spark, rows):
    schema = ("customer_name string, company_no int, acctno string, invoice_no string, "
              "due_date timestamp_ntz, coa decimal(19,2), currency string")
    return spark.createDataFrame(rows, schema)


def test_statement_takes_the_account_of_its_earliest_invoice(spark):
    days = days_rows(spark, [("ACME", 1, " A1 ", "I2", ts("2024-06-01 00:00"), d(10), "USD"),
                             ("ACME", 1, "A2 ", "I1", ts("2024-05-01 00:00"), d(20), "USD"),
                             ("ACME", 1, None, "I0", ts("2024-01-01 00:00"), d(5), "USD")])
    r = st.statement_totals(days).first()
    assert (r.acctno, r.account_count, r.invoice_count) == ("A2", 2, 3)


def test_statement_total_adds_currencies_and_counts_them(spark):
    days = days_rows(spark, [("ACME", 1, "A1", "I1", ts("2024-05-01 00:00"), d(100), "USD"),
                             ("ACME", 1, "A1", "I2", ts("2024-05-02 00:00"), d(50), "EUR"),
                             (None, None, "A1", "I3", ts("2024-05-02 00:00"), None, None)])
    got = {(r.customer_name, r.company_no): (r.total_amount, r.currency_count)
           for r in st.statement_totals(days).collect()}
    assert got == {("ACME", 1): (Decimal("150.00"), 2), (None, None): (Decimal("0.00"), 0)}


def routed(spark, mode, to, cc, trial=True):
    from receivables.config import Routing
    r = Routing(global_cc=("G@x.test",), test_address="t@x.test", safe_to=("s@x.test",),
                safe_cc=("sc@x.test",))
    df = spark.createDataFrame([("ACME", 1, to, cc, trial)],
                               "customer_name string, company_no int, to_emails array<string>, "
                               "cc_emails array<string>, trial boolean")
    return st.route(df, mode, r).collect()


def test_test_mode_redirects_to_and_copies_no_customer(spark):
    r = routed(spark, "test", ["c@x.test"], ["cc@x.test"])[0]
    assert (r.skipped, r.to, r.cc) == (False, ["t@x.test"], [])


def test_trial_safe_uses_safe_addresses_and_skips_without_real_to(spark):
    r = routed(spark, "trial-safe", ["c@x.test"], ["cc@x.test"])[0]
    assert (r.to, r.cc) == (["s@x.test"], ["G@x.test", "sc@x.test"])
    s = routed(spark, "trial-safe", [], ["cc@x.test"])[0]
    assert (s.skipped, s.to, s.cc) == (True, [], ["cc@x.test"])
    assert routed(spark, "trial", ["c@x.test"], [], trial=False) == []


def test_prod_mode_merges_global_and_contact_copies(spark):
    r = routed(spark, "prod", [" c@x.test ", ""], ["g@x.test", "k@x.test"])[0]
    assert (r.to, r.cc) == (["c@x.test"], ["G@x.test", "k@x.test"])
