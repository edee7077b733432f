"""tillroll: Spark jobs for retail invoice-line analytics.

Landed invoice lines (text exactly as exported) are typed and cleaned into
sales, from which the business reports, data-quality checks, customer and
product analyses and streaming jobs are computed as lazy DataFrames. See
``tillroll.jobs`` for one entry point per report.
"""

__version__ = "0.1.0"
