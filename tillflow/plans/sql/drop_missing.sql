SELECT * FROM invoice_lines
WHERE CustomerID IS NOT NULL AND InvoiceNo IS NOT NULL AND InvoiceDate IS NOT NULL
  AND Quantity IS NOT NULL AND UnitPrice IS NOT NULL AND NOT isnan(UnitPrice)
