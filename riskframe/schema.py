"""Names, codes and recode rules of the card-account data set.

Everything specific to the credit-default data lives here so that the
operators themselves stay generic: they take column names and rules as
arguments.
"""

from __future__ import annotations

import datetime as _dt

# Monthly repayment-status columns, latest month (September 2005) first.
# There is no PAY_1 in the wide schema.
PAY_STATUS = ["PAY_0", "PAY_2", "PAY_3", "PAY_4", "PAY_5", "PAY_6"]
BILL_AMOUNTS = [f"BILL_AMT{k}" for k in range(1, 7)]
PAY_AMOUNTS = [f"PAY_AMT{k}" for k in range(1, 7)]

KEY = "ID"
LABEL = "DEFAULT"

# The 25 columns of the wide account table, in table order.
ACCOUNT_COLUMNS = (
    [KEY, "LIMIT_BAL", "SEX", "EDUCATION", "MARRIAGE", "AGE"]
    + PAY_STATUS
    + BILL_AMOUNTS
    + PAY_AMOUNTS
    + [LABEL]
)

# The 23 documented explanatory variables, in model order.
FEATURES = (
    ["LIMIT_BAL", "SEX", "EDUCATION", "MARRIAGE", "AGE"]
    + PAY_STATUS
    + BILL_AMOUNTS
    + PAY_AMOUNTS
)

# Columns carrying category codes.
CODED_COLUMNS = ["SEX", "EDUCATION", "MARRIAGE"] + PAY_STATUS
# Columns whose distinct counts are compared before and after cleaning.
RECODED_COLUMNS = ["MARRIAGE", "EDUCATION"] + PAY_STATUS

# Statement months of the six-month window, latest first, paired with the
# wide columns that hold that month's status, balance and payment.
STATEMENT_MONTHS = [
    _dt.date(2005, 9, 1),
    _dt.date(2005, 8, 1),
    _dt.date(2005, 7, 1),
    _dt.date(2005, 6, 1),
    _dt.date(2005, 5, 1),
    _dt.date(2005, 4, 1),
]
MONTH_COLUMNS = [
    (month, PAY_STATUS[i], BILL_AMOUNTS[i], PAY_AMOUNTS[i])
    for i, month in enumerate(STATEMENT_MONTHS)
]
WINDOW_START = STATEMENT_MONTHS[-1]
WINDOW_END = STATEMENT_MONTHS[0]

# Cleaning rules for undocumented codes: MARRIAGE 0 is read as 3 ('other');
# EDUCATION 0, 5 and 6 are read as 4 ('other'); repayment statuses -2 and -1
# are read as 0 in every PAY_* column.
MARRIAGE_RECODE = {0: 3}
EDUCATION_UNDOCUMENTED = [0, 5, 6]
EDUCATION_OTHER = 4
PAY_STATUS_RECODE = {-2: 0, -1: 0}


def cleaning_rules() -> dict[str, dict[int, int]]:
    """Per-column recode mappings applied by account cleaning."""
    rules = {
        "MARRIAGE": dict(MARRIAGE_RECODE),
        "EDUCATION": {v: EDUCATION_OTHER for v in EDUCATION_UNDOCUMENTED},
    }
    for c in PAY_STATUS:
        rules[c] = dict(PAY_STATUS_RECODE)
    return rules


# Split and fold seeds; the training share is 8000 out of 10000 hash buckets.
SPLIT_SEED = 12345
TRAIN_BUCKETS = 8000
HASH_BUCKETS = 10000
N_FOLDS = 10

# Class weight for positives; other labelled rows get 1 - ratio.
CLASS_WEIGHT_RATIO = 0.85
