"""Analytical queries over the support model."""
