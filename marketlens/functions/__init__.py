"""Column expressions, plus chi-square and Student's t tail probabilities for hypothesis tests."""
