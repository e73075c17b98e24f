"""Forecasters for tables containing multiple time series.

Smoothing, ARIMA, vector autoregression and the simple baselines forecast the entire test period from the
end of the training period. Window models predict one step ahead from observed history, so scores from the
two groups are not comparable.
"""
