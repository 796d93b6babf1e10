"""Jobs on workbooks already decoded into cell grids: table extraction, validation and sheet exploration."""
