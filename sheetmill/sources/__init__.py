"""Data sources: input tables, workbook bytes, and directory trees of workbook files."""
