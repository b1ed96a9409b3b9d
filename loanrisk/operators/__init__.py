"""DataFrame operators of the credit-loss engine."""
