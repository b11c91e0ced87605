"""Operators over trip DataFrames: cleaning, typing, reports and statistics."""
