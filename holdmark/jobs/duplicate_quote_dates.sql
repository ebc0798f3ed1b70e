-- Valid quote days on more than one row, with row count and distinct non-null price count.
WITH typed_quotes AS (
    SELECT
        CASE WHEN regexp_full_match(trim(Date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN TRY_CAST(trim(Date, ' ') AS DATE) END AS Date,
        TRY_CAST(Stock_Price AS DECIMAL(22, 6)) AS Stock_Price,
        News,
        CASE WHEN regexp_full_match(trim(Interest_Rate, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
             THEN TRY_CAST(trim(Interest_Rate, ' ') AS DOUBLE) END AS Interest_Rate
    FROM stock_quotes
)
SELECT Date, count(*)::BIGINT AS Row_Count, count(DISTINCT Stock_Price)::BIGINT AS Price_Count
FROM typed_quotes
WHERE Date IS NOT NULL
GROUP BY Date
HAVING count(*) > 1
