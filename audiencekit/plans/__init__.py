"""Whole jobs over a folder of CRM tables.

Each job takes ``(spark, location, **parameters)`` and returns its result DataFrame. Jobs
that change tables also accept ``output``: a folder where they write the new table
snapshots (never over their input). Without ``output`` they only compute the result.
"""
