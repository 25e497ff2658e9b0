"""Magnitude prediction and tectonic zone clustering with MLlib."""
