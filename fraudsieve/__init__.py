"""Decide which card transactions to review, and measure the fraud that those reviews prevent."""

__version__ = "0.1.0"
