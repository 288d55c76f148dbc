"""Models that impute missing values and score loans, customers and transactions."""
