"""DataFrame operators of the ledger: rates, versions, turnover, balances and checks."""
