"""Median home prices: unpivot wide sheets into a time series and correlate it with new supply."""
