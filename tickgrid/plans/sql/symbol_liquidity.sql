WITH per AS (
  SELECT symbol,
    count(DISTINCT CASE WHEN price IS NOT NULL THEN deal_id END) AS n_deals,
    count(*) AS n_rows
  FROM ticks
  GROUP BY symbol
), total AS (
  SELECT count(DISTINCT deal_id) AS n FROM ticks WHERE price IS NOT NULL
)
SELECT symbol, n_deals::BIGINT AS n_deals, n_rows::BIGINT AS n_rows,
  n_deals / total.n AS share,
  (row_number() OVER (ORDER BY n_deals DESC, symbol::BLOB))::INTEGER AS rank
FROM per, total
