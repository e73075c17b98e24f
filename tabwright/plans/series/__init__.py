"""Jobs that profile and transform each traffic counter's time series."""
