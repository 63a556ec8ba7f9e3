-- 0/1 scores against the customer means; a value at its mean scores 0.
SELECT CustomerID, Recency, Frequency, Monetary,
       CAST(coalesce(Recency * (SELECT count(Recency) FROM metrics) < (SELECT sum(Recency) FROM metrics), false) AS INT) AS R_score,
       CAST(coalesce(Frequency * (SELECT count(*) FROM metrics) > (SELECT sum(Frequency) FROM metrics), false) AS INT) AS F_score,
       CAST(coalesce(Monetary > (SELECT avg(Monetary) FROM metrics), false) AS INT) AS M_score
FROM metrics
