"""Banking reports on balances, customers, loans and transactions."""
