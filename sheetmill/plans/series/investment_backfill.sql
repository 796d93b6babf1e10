SELECT DISTINCT workbook_id, archive_id, row_pos, vintage, year, quarter, investment_type, value
FROM investment_facts
QUALIFY vintage = 'reported' OR NOT bool_or(vintage = 'reported') OVER (PARTITION BY archive_id, year, quarter)
