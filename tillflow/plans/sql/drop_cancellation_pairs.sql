-- Cancellations and every row matching one on customer, code, price and minus quantity.
SELECT * FROM invoice_lines x
WHERE (x.InvoiceNo IS NULL OR NOT starts_with(x.InvoiceNo, 'C'))
  AND NOT EXISTS (SELECT 1 FROM invoice_lines k
                  WHERE starts_with(k.InvoiceNo, 'C') AND NOT isnan(k.UnitPrice)
                    AND k.CustomerID = x.CustomerID AND k.StockCode = x.StockCode
                    AND k.UnitPrice = x.UnitPrice AND -k.Quantity = x.Quantity)
