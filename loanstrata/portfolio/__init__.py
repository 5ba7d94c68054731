"""Portfolio analytics for disbursed loans: balances, arrears, cash flow and cost."""
