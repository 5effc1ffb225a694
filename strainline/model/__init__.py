"""Train, apply and evaluate risk-level classifiers."""
