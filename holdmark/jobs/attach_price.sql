-- Typed holdings paired with the quotes of their exact valuation day.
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
)
SELECT h.Id, h.Client_Id, h.Asset, h.Market_Value::DOUBLE AS Market_Value, h.Date_Market_Value,
       q.Stock_Price::DOUBLE AS Stock_Price
FROM typed_holdings h
JOIN typed_quotes q ON h.Date_Market_Value = q.Date
