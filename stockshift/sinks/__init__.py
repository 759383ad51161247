"""Sinks: JSON Lines and spreadsheet (CSV) exports of reports."""

from stockshift.sinks.export import export_json, flatten_movement_lines, export_sheet

__all__ = ["export_json", "flatten_movement_lines", "export_sheet"]
