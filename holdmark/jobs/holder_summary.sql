-- Per holder row: valued holdings (once per quote row of their day), the unknown-kind ones among
-- them, holdings without a valid valuation date, and holdings whose day has no quote.
WITH typed_holdings AS (
    SELECT
        Id,
        Client_Id,
        Asset,
        CASE WHEN regexp_full_match(trim(Market_Value, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
             THEN TRY_CAST(trim(Market_Value, ' ') AS DECIMAL(22, 6)) END AS Market_Value,
        CASE WHEN regexp_full_match(trim(Date_Market_Value, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN TRY_CAST(trim(Date_Market_Value, ' ') AS DATE) END AS Date_Market_Value
    FROM holdings
),
typed_quotes AS (
    SELECT
        CASE WHEN regexp_full_match(trim(Date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN TRY_CAST(trim(Date, ' ') AS DATE) END AS Date,
        TRY_CAST(Stock_Price AS DECIMAL(22, 6)) AS Stock_Price,
        News,
        CASE WHEN regexp_full_match(trim(Interest_Rate, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
             THEN TRY_CAST(trim(Interest_Rate, ' ') AS DOUBLE) END AS Interest_Rate
    FROM stock_quotes
),
quotes_per_day AS (
    SELECT Date, count(*) AS n FROM typed_quotes WHERE Date IS NOT NULL GROUP BY Date
),
flags AS (
    SELECT h.Client_Id,
           coalesce(q.n, 0) AS valued,
           CASE WHEN h.Asset IS NULL OR h.Asset NOT IN ('Stocks', 'Savings', 'Cars', 'Property')
                THEN coalesce(q.n, 0) ELSE 0 END AS unknown,
           CASE WHEN h.Date_Market_Value IS NULL THEN 1 ELSE 0 END AS no_date,
           CASE WHEN h.Date_Market_Value IS NOT NULL AND coalesce(q.n, 0) = 0 THEN 1 ELSE 0 END AS no_quote
    FROM typed_holdings h
    LEFT JOIN quotes_per_day q ON h.Date_Market_Value = q.Date
    WHERE h.Client_Id IS NOT NULL
)
SELECT c.Id AS Client_Id, c.Name, c.Surname,
       sum(f.valued)::BIGINT AS Valued_Holdings,
       sum(f.unknown)::BIGINT AS Unknown_Kind_Holdings,
       sum(f.no_date)::BIGINT AS No_Date_Holdings,
       sum(f.no_quote)::BIGINT AS No_Quote_Holdings
FROM flags f
JOIN holders c ON f.Client_Id = c.Id
GROUP BY c.Id, c.Name, c.Surname
