"""Analytical SQL patterns as DataFrame jobs.

Each module covers one small relational domain: passenger itineraries, a
product catalogue, paint consumption, cash ledgers and a naval fleet. Every
function takes the domain's tables as DataFrames and returns a DataFrame, so
the same logic runs on any table with those columns, at any size.
"""
