"""Reusable ``Column`` helpers; see :mod:`clientele.functions.columns`."""
