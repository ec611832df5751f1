"""Writers for report folders and cleaned line files."""

from tillroll.sinks.reports import (
    REPORT_LAYOUTS,
    ReportLayout,
    read_numbered_lines,
    read_report,
    slices_for,
    write_numbered_lines,
    write_report,
)

__all__ = [
    "REPORT_LAYOUTS",
    "ReportLayout",
    "read_numbered_lines",
    "read_report",
    "slices_for",
    "write_numbered_lines",
    "write_report",
]
