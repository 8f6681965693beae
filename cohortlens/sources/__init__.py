"""Sources and sinks: table folders, CSV, spreadsheet workbooks, stored tables."""
