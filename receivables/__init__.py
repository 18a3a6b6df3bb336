"""Accounts-receivable reporting on Spark.

Open balances, overdue invoices, unapplied credits, AR aging and reminder
statements computed from ledger tables as DataFrame plans. ``jobs`` runs each
report against a ledger folder; ``plans`` and ``operators`` compose them.
"""
