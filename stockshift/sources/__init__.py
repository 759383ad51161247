"""Sources: legacy extract scans, image listings, JDBC and the run's table folder."""

from stockshift.sources.extracts import Extracts, scan_parquet_extract, live
from stockshift.sources.tables import TableStore, checkpoint_root

__all__ = ["Extracts", "scan_parquet_extract", "live", "TableStore", "checkpoint_root"]
