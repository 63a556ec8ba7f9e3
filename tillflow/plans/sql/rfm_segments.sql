-- The RFM code and its segment label.
SELECT *, CAST(R_score AS VARCHAR) || CAST(F_score AS VARCHAR) || CAST(M_score AS VARCHAR) AS rfm_code,
       CASE CAST(R_score AS VARCHAR) || CAST(F_score AS VARCHAR) || CAST(M_score AS VARCHAR)
         WHEN '111' THEN 'key_value' WHEN '011' THEN 'key_retain' WHEN '101' THEN 'key_develop'
         WHEN '001' THEN 'key_winback' WHEN '110' THEN 'general_value' WHEN '010' THEN 'general_retain'
         WHEN '100' THEN 'general_develop' ELSE 'general_winback' END AS Label
FROM scores
