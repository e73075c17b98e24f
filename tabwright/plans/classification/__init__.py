"""Jobs that train, compare and apply classifiers for crash severity and flight cancellation."""
