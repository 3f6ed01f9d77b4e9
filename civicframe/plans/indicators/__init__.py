"""Yearly municipal indicators, primarily the three green-area indicators."""
