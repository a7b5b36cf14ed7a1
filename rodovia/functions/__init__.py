"""Column expressions built from Spark functions: cleaning, dates, chargeback derivations, text."""
