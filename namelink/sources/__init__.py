"""Reading inputs (tables, workbooks, listing pages) and writing outputs."""
