"""Scalar and array column expressions, plus Arrow UDF helpers for the few steps that need NumPy."""
