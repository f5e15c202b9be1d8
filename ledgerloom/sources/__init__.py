"""Reading raw tables and export files, and writing stored tables and CSV
exports."""
