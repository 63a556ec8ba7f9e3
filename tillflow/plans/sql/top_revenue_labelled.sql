SELECT t.rank, t.StockCode, l.label, t.sales FROM top_rev t JOIN labels l USING (StockCode)
