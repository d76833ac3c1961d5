"""Replenishment operators: pure ``DataFrame -> DataFrame`` functions."""
