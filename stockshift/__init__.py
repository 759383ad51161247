"""stockshift: retail inventory migration and reporting on Spark DataFrames.

The package reads a retailer's legacy point-of-sale extracts (dBase files or
Parquet copies of them), turns flat barcode lists into a product catalogue,
converts goods receipts and store returns into stock documents, merges the
results into keyed tables with repeatable loads, and reports on them.

Layout:

* ``functions``  column expressions shared by the operators
* ``sources``    extract scans (Parquet and dBase), image listings, JDBC,
                 and the versioned table folder the loads write to
* ``sinks``      JSON Lines and CSV exports
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      jobs that read a data folder and run the operators
* ``streaming``  incremental staging with Structured Streaming
"""

from stockshift.config import SiteConfig, DEFAULT_CONFIG

__all__ = ["SiteConfig", "DEFAULT_CONFIG"]
