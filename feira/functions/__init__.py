"""Scalar column expressions: calendar parts, lateness, working days, text cleaning, ratios."""
