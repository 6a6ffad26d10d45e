"""The statement of loans: its 33 columns, their order and their types.

CSV input binds fields by position, so the order below is part of the format.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 33 statement columns, in file order.
STATEMENT_COLUMNS = [
    "end_of_period",
    "loan_number",
    "region",
    "country_code",
    "country",
    "borrower",
    "guarantor_country_code",
    "guarantor",
    "loan_type",
    "loan_status",
    "interest_rate",
    "currency_of_commitment",
    "project_id",
    "project_name",
    "original_principal_amount",
    "cancelled_amount",
    "undisbursed_amount",
    "disbursed_amount",
    "repaid_to_ibrd",
    "due_to_ibrd",
    "exchange_adjustment",
    "borrowers_obligation",
    "sold_3rd_party",
    "repaid_3rd_party",
    "due_3rd_party",
    "loans_held",
    "first_repayment_date",
    "last_repayment_date",
    "agreement_signing_date",
    "board_approval_date",
    "effective_date_most_recent",
    "closed_date_most_recent",
    "last_disbursement_date",
]

# The twelve amounts, in US dollars.
AMOUNT_COLUMNS = [
    "original_principal_amount",
    "cancelled_amount",
    "undisbursed_amount",
    "disbursed_amount",
    "repaid_to_ibrd",
    "due_to_ibrd",
    "exchange_adjustment",
    "borrowers_obligation",
    "sold_3rd_party",
    "repaid_3rd_party",
    "due_3rd_party",
    "loans_held",
]

# The eight dates: the statement period and seven loan dates.
DATE_COLUMNS = [
    "end_of_period",
    "first_repayment_date",
    "last_repayment_date",
    "agreement_signing_date",
    "board_approval_date",
    "effective_date_most_recent",
    "closed_date_most_recent",
    "last_disbursement_date",
]

RATE_COLUMN = "interest_rate"

# loan_number and the eleven other text columns.
TEXT_COLUMNS = [
    c
    for c in STATEMENT_COLUMNS
    if c not in AMOUNT_COLUMNS and c not in DATE_COLUMNS and c != RATE_COLUMN
]

# Columns that hold something other than text once typed.
TYPED_COLUMNS = [c for c in STATEMENT_COLUMNS if c not in TEXT_COLUMNS]


def _clean_type(name: str) -> T.DataType:
    if name in DATE_COLUMNS:
        return T.DateType()
    if name in AMOUNT_COLUMNS:
        return T.DoubleType()
    if name == RATE_COLUMN:
        return T.FloatType()
    return T.StringType()


def _ledger_type(name: str) -> T.DataType:
    if name in DATE_COLUMNS:
        return T.TimestampType()
    return _clean_type(name)


# All 33 columns as text, the way CSV files and raw tables carry them.
RAW_STATEMENT = T.StructType([T.StructField(c, T.StringType(), True) for c in STATEMENT_COLUMNS])

# The cleaned statement: dates as DATE, rate as FLOAT, amounts as DOUBLE.
CLEAN_STATEMENT = T.StructType([T.StructField(c, _clean_type(c), True) for c in STATEMENT_COLUMNS])

# Numbers typed but dates kept as text: the schema-on-read external table.
EXTERNAL_STATEMENT = T.StructType(
    [
        T.StructField(c, T.StringType() if c in DATE_COLUMNS else _clean_type(c), True)
        for c in STATEMENT_COLUMNS
    ]
)

# The keyed database copy: serial_no, then the 33 columns with dates as timestamps.
LEDGER = T.StructType(
    [T.StructField("serial_no", T.LongType(), True)]
    + [T.StructField(c, _ledger_type(c), True) for c in STATEMENT_COLUMNS]
)

# The keyed history built here: serial_no, then the 33 cleaned columns.
KEYED_STATEMENT = T.StructType(
    [T.StructField("serial_no", T.LongType(), True)] + list(CLEAN_STATEMENT.fields)
)

# The envelope of a message broker record.
MESSAGE_ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

# The header text of the first statement field, as the CSV files give it.
HEADER_FIRST_FIELD = "End of Period"

# Loan statuses the reports single out.
FULLY_REPAID = "Fully Repaid"
FULLY_CANCELLED = "Fully Cancelled"

# Countries of the interest-rate report.
RATE_REPORT_COUNTRIES = ["India", "China", "Japan", "World", "Zimbabwe", "Bolivia", "Nepal"]
