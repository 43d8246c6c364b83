"""Reading raw inputs: extracts, landing files and the raw zone tables."""

from tillflow.sources.extracts import (
    bind_extract,
    bind_fields,
    client_rows,
    product_rows,
    read_extract_csv,
    store_rows,
)
from tillflow.sources.feed import (
    FileSelection,
    bind_feed,
    classify_lines,
    feed_data_lines,
    file_dates,
    file_manifest,
    read_feed_csv,
    scan_feed,
    select_lines,
    selected_files,
)
from tillflow.sources.raw import RawZone

__all__ = [
    "FileSelection",
    "RawZone",
    "bind_extract",
    "bind_feed",
    "bind_fields",
    "classify_lines",
    "client_rows",
    "feed_data_lines",
    "file_dates",
    "file_manifest",
    "product_rows",
    "read_extract_csv",
    "read_feed_csv",
    "scan_feed",
    "select_lines",
    "selected_files",
    "store_rows",
]
