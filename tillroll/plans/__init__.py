"""Retail jobs built from the operators: reports, analyses, warehouse loads."""
