"""Customer segmentation and campaign analytics as composable Spark DataFrame jobs.

Subpackages:

* ``sources``    typed reads of the CRM tables and parsing of uploaded customer CSV files
* ``functions``  column expressions (rates, templates, relative dates, tag splitting, ids)
* ``operators``  DataFrame-to-DataFrame building blocks (rules, metrics, funnels, delivery state)
* ``plans``      whole jobs over a table location, including their writes
* ``streaming``  Structured Streaming versions of the delivery jobs
"""

__version__ = "0.1.0"
