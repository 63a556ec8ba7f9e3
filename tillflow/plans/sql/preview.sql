SELECT * FROM clean
ORDER BY InvoiceNo NULLS FIRST, StockCode NULLS FIRST, InvoiceDate NULLS FIRST, Quantity NULLS FIRST,
         UnitPrice NULLS FIRST, CustomerID NULLS FIRST, Description NULLS FIRST, Country NULLS FIRST
LIMIT 10
