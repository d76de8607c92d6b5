"""Spark jobs for support-desk analytics on an investment platform.

The help desk and the platform share no join key. This package resolves each ticket's requester and
uses the result to show who needs the most help and when the support team will be under pressure.
"""

__version__ = "0.1.0"
