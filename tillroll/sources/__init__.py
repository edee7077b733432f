"""Sources: landed tables, CSV exports, zipped workbooks and staging."""
