"""Waste tonnage from historical CSV files and newer declarations, classified as recovery or disposal."""
