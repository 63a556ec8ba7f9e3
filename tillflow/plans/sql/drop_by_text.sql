SELECT * FROM invoice_lines WHERE StockCode IS NULL OR StockCode NOT IN ('POST', 'M', 'DOT')
