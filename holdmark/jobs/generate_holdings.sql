-- Synthetic holdings 1..n (n = rows of holdings), seed 42, as of 2022-12-12.  Each row's digest
-- is md5('42:<id>'); the draws read hex digits 1-15 (owner), 16-17 (kind), 18-25 (value) and
-- 26-32 (days back), each reduced modulo the size of its range.
WITH bounds AS (
    SELECT (SELECT count(*) FROM holdings) AS n,
           (SELECT count(*) FROM holders) AS h,
           (SELECT count(*) FROM stock_quotes) AS d
),
ids AS (
    SELECT i.range AS id, md5('42:' || i.range) AS digest, b.h, b.d FROM bounds b, range(1, b.n + 1) i
),
drawn AS (
    SELECT id,
           1 + (('0x' || substr(digest, 1, 15))::BIGINT % h) AS Client_Id,
           ['Stocks', 'Savings', 'Cars', 'Property'][1 + (('0x' || substr(digest, 16, 2))::BIGINT % 4)] AS Asset,
           100 + (('0x' || substr(digest, 18, 8))::BIGINT % 99901) AS Value,
           1 + (('0x' || substr(digest, 26, 7))::BIGINT % d) AS Back
    FROM ids
)
SELECT id AS Id, Client_Id, Asset,
       CASE WHEN Asset <> 'Stocks' THEN CAST(Value AS VARCHAR) END AS Market_Value,
       strftime(DATE '2022-12-12' - CAST(Back AS INTEGER), '%Y-%m-%d') AS Date_Market_Value
FROM drawn
