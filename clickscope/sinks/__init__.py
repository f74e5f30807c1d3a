"""Report row formats and the writers that store them."""

from clickscope.sinks.reports import (
    REPORT_TABLES,
    session_detail_rows,
    session_random_extract_rows,
    top10_category_rows,
    top10_session_rows,
)

__all__ = [
    "REPORT_TABLES",
    "session_detail_rows",
    "session_random_extract_rows",
    "top10_category_rows",
    "top10_session_rows",
]
