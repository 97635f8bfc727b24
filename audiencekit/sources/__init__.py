"""Typed table reads and the uploaded-CSV parser."""
