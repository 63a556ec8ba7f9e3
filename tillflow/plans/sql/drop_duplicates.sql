SELECT DISTINCT * FROM invoice_lines
