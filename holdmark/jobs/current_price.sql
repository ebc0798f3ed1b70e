-- The quote of the latest quoted day on or before 2022-12-12; highest non-null price of that day.
WITH typed_quotes AS (
    SELECT
        CASE WHEN regexp_full_match(trim(Date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN TRY_CAST(trim(Date, ' ') AS DATE) END AS Date,
        TRY_CAST(Stock_Price AS DECIMAL(22, 6)) AS Stock_Price,
        News,
        CASE WHEN regexp_full_match(trim(Interest_Rate, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
             THEN TRY_CAST(trim(Interest_Rate, ' ') AS DOUBLE) END AS Interest_Rate
    FROM stock_quotes
),
latest AS (SELECT max(Date) AS Price_Date FROM typed_quotes WHERE Date <= DATE '2022-12-12')
SELECT l.Price_Date,
       (SELECT max(Stock_Price) FROM typed_quotes q WHERE q.Date = l.Price_Date)::DOUBLE AS Price
FROM latest l
