SELECT CAST(count(*) AS BIGINT) AS customers, CAST(avg(Recency) AS DOUBLE) AS avg_recency,
       CAST(avg(Frequency) AS DOUBLE) AS avg_frequency, CAST(avg(Monetary) AS DOUBLE) AS avg_monetary
FROM metrics
