"""Jobs that forecast the time series of each traffic counter."""
