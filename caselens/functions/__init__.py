"""Column expressions shared by the operators: dates, words, JSON checks, report text."""
