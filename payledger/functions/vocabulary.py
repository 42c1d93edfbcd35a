"""Fixed texts of the reconciliation: report headers, kinds, verdicts.

These values appear in the saved report sheets and in the verdict column,
so they must be spelled exactly as below.
"""

# Netting report members of a payout batch, and the ledger kind each one books.
ACCRUALS_MEMBER = "netting_report_accruals.csv"
RETURNS_MEMBER = "netting_report_returns_and_compensations.csv"
KIND_ACCRUAL = "accrual"
KIND_RETURN = "return"
KIND_POINTS = "points"
KINDS = (KIND_ACCRUAL, KIND_RETURN, KIND_POINTS)

# Nominative Russian month names, January to December, as report headers spell them.
MONTH_NAMES = ["Январь", "Февраль", "Март", "Апрель", "Май", "Июнь",
               "Июль", "Август", "Сентябрь", "Октябрь", "Ноябрь", "Декабрь"]

# Report header word for each kind: accruals, returns, loyalty points.
KIND_HEADER = {KIND_ACCRUAL: "Начисления", KIND_RETURN: "Возвраты", KIND_POINTS: "Баллы"}
# Sort rank of each kind inside one month of the report.
KIND_RANK = {KIND_ACCRUAL: 1, KIND_RETURN: 2, KIND_POINTS: 3}

# Verdict texts: paid in full, paid more, paid less, nothing to compare with.
VERDICT_OK = "ок"
VERDICT_OVERPAID = "перевели больше"
VERDICT_UNDERPAID = "перевели меньше"
VERDICT_UNKNOWN = "-"

# Order status given to an auto-imported document that a manager re-entered.
STATUS_CANCELLED = "Отменен"

# Base and summary column headers of the wide report sheet, in sheet order.
HEADER_DOC_NO = "Номер"
HEADER_DOC_DATE = "Дата"
HEADER_REPORT_MONTH = "Отчетный месяц"
HEADER_ORDER_ID = "Номер по данным клиента"
HEADER_ERP_AMOUNT = "Сумма из 1С"
HEADER_MARKETPLACE_AMOUNT = "Сумма из ЛК"
HEADER_ORDER_STATUS = "Статус заказа"
HEADER_TOTAL = "Сумма итого"
HEADER_VERDICT = "Проверка"
HEADER_COMMENT = "Комментарий"
BASE_HEADERS = [HEADER_DOC_NO, HEADER_DOC_DATE, HEADER_REPORT_MONTH, HEADER_ORDER_ID,
                HEADER_ERP_AMOUNT, HEADER_MARKETPLACE_AMOUNT, HEADER_ORDER_STATUS]
SUMMARY_HEADERS = [HEADER_TOTAL, HEADER_VERDICT, HEADER_COMMENT]

# Marketplace order statuses that the order report is expected to carry.
KNOWN_STATUSES = ["DELIVERED", "RETURNED", "CANCELLED", "DELIVERY"]
