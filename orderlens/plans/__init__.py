"""Runnable jobs: each reads a folder of raw tables (or staged tables) and returns a DataFrame."""
