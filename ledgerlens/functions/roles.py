"""Ledger roles of columns, decided from column names only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Name patterns per role, tested in this role order; the first role with a
# pattern contained in the lower-cased column name wins.
ROLE_PATTERNS = {
    "date": ["date", "txn_date", "value_date", "transaction_date", "created_date"],
    "amount": ["amount", "txn_amt", "transaction_value", "value", "sum"],
    "type": ["type", "cr_dr_flag", "transaction_type", "direction"],
    "account": ["account", "user_id", "account_no", "customer_id", "account_number"],
}

# Name keywords that mark a money column.
CURRENCY_NAME_KEYWORDS = ["amount", "price", "cost", "revenue", "income", "expense"]

# Value shapes that mark a money column: searched in the text, case-sensitive.
CURRENCY_VALUE_PATTERNS = [
    r"\$[\d,]",
    r"[\d,]\.?\s*[A-Z]{3}",
    r"[A-Z]{3}\s*[\d,]",
]


def role_of(name: str) -> str | None:
    lower = name.lower()
    for role, patterns in ROLE_PATTERNS.items():
        if any(p in lower for p in patterns):
            return role
    return None


def role_col(name_col: Column) -> Column:
    """The same rule as :func:`role_of` as an expression over a name column."""
    lower = F.lower(name_col)
    expr = None
    for role, patterns in ROLE_PATTERNS.items():
        cond = None
        for p in patterns:
            c = lower.contains(F.lit(p))
            cond = c if cond is None else (cond | c)
        expr = F.when(cond, F.lit(role)) if expr is None else expr.when(cond, F.lit(role))
    return expr.otherwise(F.lit(None).cast("string"))


def currency_name_col(name_col: Column) -> Column:
    lower = F.lower(name_col)
    cond = None
    for k in CURRENCY_NAME_KEYWORDS:
        c = lower.contains(F.lit(k))
        cond = c if cond is None else (cond | c)
    return cond


def currency_value_col(text: Column) -> Column:
    return text.rlike("|".join(CURRENCY_VALUE_PATTERNS))
