"""Algebra on the few numbers that an aggregation returns."""

from __future__ import annotations


def inverse(matrix: list[list[float]], least: float = 0.0) -> list[list[float]] | None:
    """Inverse of a small positive definite matrix; None if a pivot isn't above ``least``."""
    size = len(matrix)
    rows = [[*map(float, row), *(float(n == m) for m in range(size))] for n, row in enumerate(matrix)]
    for n in range(size):
        if not rows[n][n] > least:
            return None
        rows[n] = [value / rows[n][n] for value in rows[n]]
        for m in range(size):
            if m != n:
                rows[m] = [a - rows[m][n] * b for a, b in zip(rows[m], rows[n])]
    return [row[size:] for row in rows]
