-- uses: open_credit_all
SELECT trim(user_doc) AS invoice_no, rtrim(line) AS line, open_balance AS oa,
  CAST(CASE WHEN (CAST(TIMESTAMP '{as_of}' AS DATE) - CAST(post_gl_date AS DATE)) BETWEEN 0 AND 30 THEN open_balance ELSE 0 END AS DECIMAL(19,2)) AS b_00_30,
  CAST(CASE WHEN (CAST(TIMESTAMP '{as_of}' AS DATE) - CAST(post_gl_date AS DATE)) BETWEEN 31 AND 60 THEN open_balance ELSE 0 END AS DECIMAL(19,2)) AS b_31_60,
  CAST(CASE WHEN (CAST(TIMESTAMP '{as_of}' AS DATE) - CAST(post_gl_date AS DATE)) BETWEEN 61 AND 90 THEN open_balance ELSE 0 END AS DECIMAL(19,2)) AS b_61_90,
  CAST(CASE WHEN (CAST(TIMESTAMP '{as_of}' AS DATE) - CAST(post_gl_date AS DATE)) BETWEEN 91 AND 180 THEN open_balance ELSE 0 END AS DECIMAL(19,2)) AS b_91_180,
  CAST(CASE WHEN (CAST(TIMESTAMP '{as_of}' AS DATE) - CAST(post_gl_date AS DATE)) BETWEEN 181 AND 360 THEN open_balance ELSE 0 END AS DECIMAL(19,2)) AS b_181_360,
  CAST(CASE WHEN (CAST(TIMESTAMP '{as_of}' AS DATE) - CAST(post_gl_date AS DATE)) > 360 THEN open_balance ELSE 0 END AS DECIMAL(19,2)) AS b_over_360
FROM open_credit_all WHERE open_balance < 0
