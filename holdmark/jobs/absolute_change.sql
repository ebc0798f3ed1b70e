-- Current total rounded half-up to cents, and its change from the base total rounded to cents.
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
priced AS (
    SELECT h.Id, h.Client_Id, h.Asset, h.Date_Market_Value,
           CAST(DATE '2022-12-12' - h.Date_Market_Value AS INTEGER) AS Days,
           CASE WHEN h.Asset = 'Stocks' THEN q.Stock_Price ELSE h.Market_Value END AS Market_Value
    FROM typed_holdings h
    JOIN typed_quotes q ON h.Date_Market_Value = q.Date
),
today AS (
    SELECT max(Stock_Price) AS Price
    FROM typed_quotes
    WHERE Date = (SELECT max(Date) FROM typed_quotes WHERE Date <= DATE '2022-12-12')
),
valued AS (
    SELECT *,
        CASE
            WHEN Asset = 'Stocks' THEN CAST((SELECT Price FROM today) AS DECIMAL(38, 14))
            WHEN Asset = 'Savings' THEN CAST(Market_Value
                * CAST(1 + CAST(-0.00003 AS DECIMAL(8, 8)) * Days AS DECIMAL(15, 8)) AS DECIMAL(38, 14))
            WHEN Asset = 'Cars' THEN CAST(Market_Value
                * CAST(1 + CAST(-0.004 AS DECIMAL(8, 8)) * Days AS DECIMAL(15, 8)) AS DECIMAL(38, 14))
            WHEN Asset = 'Property' THEN CAST(Market_Value
                * CAST(1 + CAST(0.0015 AS DECIMAL(8, 8)) * Days AS DECIMAL(15, 8)) AS DECIMAL(38, 14))
        END AS Current_Market_Value
    FROM priced
),
totals AS (
    SELECT c.Id AS Client_Id, c.Name, c.Surname,
           sum(v.Market_Value) AS Market_Value,
           sum(v.Current_Market_Value) AS Current_Market_Value
    FROM valued v
    JOIN holders c ON v.Client_Id = c.Id
    GROUP BY c.Id, c.Name, c.Surname
),
rounded AS (
    SELECT Client_Id, Name, Surname, Market_Value,
           round(Current_Market_Value, 2) AS Current_Market_Value,
           round(round(Current_Market_Value, 2) - Market_Value, 2) AS Absolute_Change
    FROM totals
)
SELECT Client_Id, Name, Surname, Current_Market_Value::DOUBLE AS Current_Market_Value,
       Absolute_Change::DOUBLE AS Absolute_Assets_Value_Fluctuation
FROM rounded
