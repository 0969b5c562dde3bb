"""Reusable distributed operators that stay balanced under key skew."""
