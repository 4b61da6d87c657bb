"""Shared column expressions for dates, money, text and CSV fields."""
