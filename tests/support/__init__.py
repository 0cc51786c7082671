"""Shared test data, brute-force reference implementations and comparison helpers."""
