SELECT deal_id, symbol, moment, price, x1, x2, x3, x4, arrived, source_file
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY deal_id
    ORDER BY arrived DESC, source_file::BLOB DESC, symbol::BLOB DESC NULLS FIRST, moment DESC NULLS FIRST,
      price DESC NULLS FIRST, x1::BLOB DESC NULLS FIRST, x2 DESC NULLS FIRST, x3 DESC NULLS FIRST,
      x4::BLOB DESC NULLS FIRST
  ) AS rn
  FROM ticks
)
WHERE rn = 1
