"""Loan origination analyses: applicants, approvals and time to disbursement."""
