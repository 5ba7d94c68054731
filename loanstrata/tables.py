"""Specs and cleaning rules for the lender's four source tables."""

from __future__ import annotations

from loanstrata.operators.cleaning import (
    DECIMAL_NUMBER,
    ISO_DATE,
    MIXED_DATE,
    WHOLE_NUMBER,
    FlagPresent,
    ImputeBlank,
    NullNegative,
    TableSpec,
)

# Placeholder imputed for a missing province.
UNKNOWN_PROVINCE = "UNKNOWN"

CUSTOMERS = TableSpec(
    name="customers",
    columns=("customer_id", "created_at", "birth_date", "province", "segment"),
    types={"created_at": ISO_DATE, "birth_date": ISO_DATE},
    rules=(ImputeBlank("province", UNKNOWN_PROVINCE, flag="is_province_imputed"),),
    feed="customer_updates",
)

APPLICATIONS = TableSpec(
    name="loan_applications",
    columns=(
        "application_id",
        "customer_id",
        "applied_at",
        "product",
        "channel",
        "requested_amount",
        "term_months",
        "credit_score",
        "status",
    ),
    types={
        "applied_at": ISO_DATE,
        "requested_amount": DECIMAL_NUMBER,
        "term_months": WHOLE_NUMBER,
        "credit_score": WHOLE_NUMBER,
    },
    rules=(NullNegative("requested_amount", flag="is_requested_amount_invalid"),),
    parent=CUSTOMERS,
    feed="application_updates",
    one_row_per_key=False,
)

DISBURSEMENTS = TableSpec(
    name="disbursements",
    columns=(
        "disbursement_id",
        "application_id",
        "disbursed_at",
        "disbursed_amount",
        "annual_interest_rate",
        "term_months",
    ),
    types={
        "disbursed_at": MIXED_DATE,
        "disbursed_amount": DECIMAL_NUMBER,
        "annual_interest_rate": DECIMAL_NUMBER,
        "term_months": WHOLE_NUMBER,
    },
    parent=APPLICATIONS,
    feed="disbursement_updates",
)

INSTALLMENTS = TableSpec(
    name="installments",
    columns=(
        "installment_id",
        "disbursement_id",
        "installment_number",
        "due_date",
        "due_amount",
        "paid_at",
        "paid_amount",
    ),
    types={
        "due_date": ISO_DATE,
        "due_amount": DECIMAL_NUMBER,
        "paid_at": ISO_DATE,
        "paid_amount": DECIMAL_NUMBER,
    },
    rules=(FlagPresent("paid_at", flag="is_paid"),),
    parent=DISBURSEMENTS,
    feed="installment_updates",
    ids_in_runs=True,
)

# In dependency order: parent tables come before their children.
EXTRACTS = (CUSTOMERS, APPLICATIONS, DISBURSEMENTS, INSTALLMENTS)
FACT_TABLES = (APPLICATIONS, DISBURSEMENTS, INSTALLMENTS)
