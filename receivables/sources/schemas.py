"""Declared schemas of the twelve ledger tables.

Money is decimal(19,4); times are timestamps without zone; keys are text and
arrive untrimmed.
"""

from __future__ import annotations

import re

from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TYPES: dict[str, DataType] = {
    "STRING": StringType(),
    "INT": IntegerType(),
    "BIGINT": LongType(),
    "TIMESTAMP_NTZ": TimestampNTZType(),
    "DECIMAL(19,4)": DecimalType(19, 4),
}


def _struct(columns: str) -> StructType:
    """``"a STRING, b DECIMAL(19,4)"`` -> StructType (only the types above)."""
    fields = re.findall(r"(\w+) ([A-Z_]+(?:\(\d+,\d+\))?)", columns)
    return StructType([StructField(n, _TYPES[t], True) for n, t in fields])


SCHEMAS: dict[str, StructType] = {
    name: _struct(ddl)
    for name, ddl in {
        "ar_invoices": (
            "companyno INT, subc STRING, acctno STRING, doc_no STRING, line STRING, user_doc STRING, "
            "doc_category STRING, doc_status INT, name STRING, doc_date TIMESTAMP_NTZ, "
            "inv_date TIMESTAMP_NTZ, inv_due TIMESTAMP_NTZ, post_gl_date TIMESTAMP_NTZ, "
            "updated_dte TIMESTAMP_NTZ, doc_total DECIMAL(19,4), c_doc_total DECIMAL(19,4), "
            "curency_conv STRING, arap_curency_state INT, parent_doccategory STRING, "
            "parent_doc_no STRING, sman1_code STRING"
        ),
        "ar_payments": (
            "pay_doc_no STRING, pay_doc_category STRING, doc_status INT, amount DECIMAL(19,4), "
            "c_amount DECIMAL(19,4), orig_netamount DECIMAL(19,4), c_orig_netamount DECIMAL(19,4), "
            "period_date TIMESTAMP_NTZ"
        ),
        "cheque_lines": (
            "pay_doc_no STRING, pay_doc_category STRING, doc_type STRING, amount DECIMAL(19,4), "
            "c_amount DECIMAL(19,4), pay_apply TIMESTAMP_NTZ"
        ),
        "invoice_headers": (
            "doc_no STRING, user_doc STRING, companyno INT, doc_status INT, hous_airbill STRING, "
            "mast_airbill STRING"
        ),
        "invoice_lines": "doc_no STRING, line_no INT, unitp DECIMAL(19,4)",
        "invoice_orders": "doc_no STRING, cust_po STRING",
        "credit_docs": (
            "acctno STRING, doc_no STRING, line STRING, user_doc STRING, doc_date TIMESTAMP_NTZ, "
            "doc_total DECIMAL(19,4), c_doc_total DECIMAL(19,4), void_total DECIMAL(19,4), "
            "c_void_total DECIMAL(19,4), updated_dte TIMESTAMP_NTZ"
        ),
        "ar_ap_entries": (
            "acctno STRING, doc_no STRING, line STRING, user_doc STRING, ar_ap STRING, "
            "doc_date TIMESTAMP_NTZ, doc_total DECIMAL(19,4), c_doc_total DECIMAL(19,4)"
        ),
        "cheque_headers": (
            "check_no STRING, acctno STRING, crdt_doc_no STRING, crdt_line STRING, "
            "check_date TIMESTAMP_NTZ, applied DECIMAL(19,4), c_applied DECIMAL(19,4)"
        ),
        "order_documents": (
            "doc_no STRING, doc_kind STRING, parent_doccategory STRING, parent_doc_no STRING, "
            "user_doc STRING"
        ),
        "customer_search": "acctno STRING, subc STRING, cust_vend STRING, search10 STRING",
        "contacts": (
            "contact_id BIGINT, acctno STRING, ccode STRING, division STRING, depart STRING, "
            "email STRING"
        ),
    }.items()
}

# Text keys and codes of each table: the snapshot loader removes their trailing
# blanks (leading blanks change matches, so they stay).
KEY_COLUMNS: dict[str, tuple[str, ...]] = {
    "ar_invoices": (
        "subc", "acctno", "doc_no", "line", "user_doc", "doc_category", "curency_conv",
        "parent_doccategory", "parent_doc_no", "sman1_code",
    ),
    "ar_payments": ("pay_doc_no", "pay_doc_category"),
    "cheque_lines": ("pay_doc_no", "pay_doc_category", "doc_type"),
    "invoice_headers": ("doc_no", "user_doc", "hous_airbill", "mast_airbill"),
    "invoice_lines": ("doc_no",),
    "invoice_orders": ("doc_no", "cust_po"),
    "credit_docs": ("acctno", "doc_no", "line", "user_doc"),
    "ar_ap_entries": ("acctno", "doc_no", "line", "user_doc", "ar_ap"),
    "cheque_headers": ("check_no", "acctno", "crdt_doc_no", "crdt_line"),
    "order_documents": ("doc_no", "doc_kind", "parent_doccategory", "parent_doc_no", "user_doc"),
    "customer_search": ("acctno", "subc", "cust_vend"),
    "contacts": ("acctno", "ccode", "division", "depart"),
}
