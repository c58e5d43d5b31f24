"""Jobs that ingest workbooks, report documents and exports into the warehouse."""
