"""Structured Streaming jobs that keep stored sales and their totals current
while order lines arrive."""
