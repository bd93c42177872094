"""Generic DataFrame operators: ordered sequences, merges, history, checks, audits."""
