"""Audit operators: pure DataFrame -> DataFrame functions, grouped by report section."""
