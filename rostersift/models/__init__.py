"""MLlib models trained on inbox and ledger data."""
