"""Jobs that preprocess the crash and flight tables for classification."""
