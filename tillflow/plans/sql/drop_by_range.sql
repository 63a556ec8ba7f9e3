SELECT * FROM invoice_lines WHERE UnitPrice IS NULL OR isnan(UnitPrice) OR NOT (UnitPrice <= 0)
