"""Sources and sinks: report files, workbooks, versioned and bucketed stored tables."""
