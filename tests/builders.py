"""Small landed tables written by the tests themselves.

All names, ids and amounts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

ERP = ("doc_no string, doc_date string, order_id bigint, amount decimal(18,2), author string, "
       "comment string, export_file string, row_seq bigint")
LINES = ("order_id bigint, partner_order_id string, campaign_id bigint, order_date timestamp_ntz, "
         "offer_sku string, offer_name string, offer_status string, delivered_or_returned int, "
         "billing_price decimal(18,2), netting_amount decimal(18,2), bank_order_id bigint, "
         "bank_order_date string, report_file string, line_seq bigint")
SETTLED = ("bank_order_id bigint, report_member string, order_id bigint, offer_sku string, "
           "transaction_type string, transaction_sum decimal(18,2), transaction_ts timestamp_ntz, "
           "loaded_at timestamp_ntz")
ROLES = "author string, role string, active boolean"
MANIFEST = "bank_order_id bigint, report_id string, requested_at timestamp_ntz"
CELLS = "sheet_row bigint, header string, cell_value string"

ACCRUALS = "netting_report_accruals.csv"
RETURNS = "netting_report_returns_and_compensations.csv"
INTEGRATION = "svc_import"
MANAGER = "Manager One"
CLERK = "Clerk One"


def d(x):
    return None if x is None else Decimal(x)


def write(spark, folder, tables):
    for name, (schema, rows) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def erp_row(doc_no, date, order_id, amount, author, month, seq):
    return (doc_no, date, order_id, d(amount), author, None,
            f"exports/{month}/erp_orders_{month}.xlsx", seq)


def line(order_id, status, qty, price, points, bank, bank_date, seq, campaign=21870441,
         order_date=dt.datetime(2025, 4, 15, 10, 0), month="2025-04", sku="SKU-1"):
    return (order_id, None, campaign, order_date, sku, "thing", status, qty, d(price), d(points),
            bank, bank_date, f"united_orders_{month}.zip", seq)


def settled(bank, member, order_id, kind_type, amount, ts=dt.datetime(2025, 4, 20, 12, 0),
            loaded=dt.datetime(2025, 5, 2, 8, 0), sku="SKU-1"):
    return (bank, member, order_id, sku, kind_type, d(amount), ts, loaded)


def golden_tables():
    """Two batches share April 2025; one order is re-entered by a manager."""
    erp = [
        erp_row("D1", "05.11.2025 10:00:00", 1, "110.50", INTEGRATION, "2025-11", 0),
        erp_row("M1", "6.11.2025 9:00:00", 1, "110.00", MANAGER, "2025-11", 1),
        erp_row("D2", "01.04.2025 12:00:00", 2, "200.00", CLERK, "2025-04", 2),
        erp_row("D3", "02.04.2025 12:00:00", 3, "30.00", INTEGRATION, "2025-04", 3),
        erp_row("D4", "03.04.2025 12:00:00", None, "15.00", CLERK, "2025-04", 4),
        erp_row("D1", "05.11.2025 10:00:00", 1, "999.00", INTEGRATION, "2025-12", 5),
        erp_row(None, "07.04.2025 12:00:00", 2, "1.00", CLERK, "2025-04", 6),
    ]
    lines = [
        line(1, None, 1, "10.00", None, None, None, 1),
        line(1, "DELIVERED", 2, "50.00", "5.00", 100, "10.05.2025", 2),
        line(1, " returned", None, "10.00", None, 999, "10.06.2025", 3),
        line(2, "DELIVERED", 1, "200.00", None, 101, "25.05.2025", 4),
        line(3, "DELIVERED", 1, "30.00", None, 102, None, 5),
        line(3, "DELIVERED", 1, None, None, 102, None, 6),
        line(None, "DELIVERED", 1, "70.00", None, 100, "10.05.2025", 7),
    ]
    money = [
        settled(100, ACCRUALS, 1, "buyer_payment", "110.00"),
        settled(101, ACCRUALS, 1, "buyer_payment", "60.00"),
        settled(101, ACCRUALS, 2, "buyer_payment", "220.00"),
        settled(101, RETURNS, 2, "refund", "-20.00"),
        settled(101, RETURNS, None, "compensation", "500.00"),
        settled(102, ACCRUALS, 3, "buyer_payment", "30.00"),
    ]
    roles = [(INTEGRATION, "integration", True), (MANAGER, "manager", True), (CLERK, "clerk", True)]
    return {
        "erp_exports": (ERP, erp),
        "offer_transactions": (LINES, lines),
        "settlement_transactions": (SETTLED, money),
        "author_roles": (ROLES, roles),
        "report_manifest": (MANIFEST, [(100, "r-100", dt.datetime(2025, 6, 1)),
                                       (101, None, dt.datetime(2025, 6, 1))]),
        "saved_report_cells": (CELLS, [(2, "Номер", "D1"), (2, "2025 Апрель Начисления", "60")]),
    }
