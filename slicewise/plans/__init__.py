"""Named analyses, stored-table maintenance and end-to-end load jobs."""
