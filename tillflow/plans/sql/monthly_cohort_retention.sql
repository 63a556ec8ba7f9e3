-- Customers of each first-purchase month who buy again in each later month.
SELECT * FROM (
  WITH seen AS (SELECT DISTINCT CustomerID, strftime(InvoiceDate, '%Y-%m') AS month FROM clean WHERE InvoiceDate IS NOT NULL),
       first AS (SELECT CustomerID, min(month) AS cohort_month FROM seen WHERE CustomerID IS NOT NULL GROUP BY 1),
       months AS (SELECT DISTINCT month FROM seen)
  SELECT cohort_month, m.month,
         CAST(datediff('month', CAST(cohort_month || '-01' AS DATE), CAST(m.month || '-01' AS DATE)) AS INT) AS months_since,
         count(DISTINCT f.CustomerID) AS cohort_size, count(s.CustomerID) AS active,
         100.0::DOUBLE * count(s.CustomerID) / count(DISTINCT f.CustomerID) AS retention_pct
  FROM first f JOIN months m ON m.month >= f.cohort_month
  LEFT JOIN seen s ON s.CustomerID = f.CustomerID AND s.month = m.month
  GROUP BY 1, 2)
