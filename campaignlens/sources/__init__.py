"""Reading raw extracts and writing stored tables, exports and reports."""
