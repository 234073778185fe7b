"""Numeric literals for SQL expressions."""

from __future__ import annotations


def double(value: float) -> str:
    """Return a lossless SQL literal for a finite double. The suffix prevents parsing as DECIMAL."""
    return f"{float(value)!r}D"
