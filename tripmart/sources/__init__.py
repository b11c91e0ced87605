"""Readers for monthly trip deliveries, the trip table and the landing folder."""
