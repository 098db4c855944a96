"""Reading and writing tables, downloads and reports."""
