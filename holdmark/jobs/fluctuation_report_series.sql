-- The report for each month end of January to November 2022 and for 2022-12-12, brute force.
WITH as_of_dates AS (
    SELECT CAST(d AS DATE) AS As_Of FROM (VALUES ('2022-01-31'), ('2022-02-28'), ('2022-03-31'), ('2022-04-30'), ('2022-05-31'), ('2022-06-30'), ('2022-07-31'), ('2022-08-31'), ('2022-09-30'), ('2022-10-31'), ('2022-11-30'), ('2022-12-12')) t(d)
),
typed_holdings AS (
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
    SELECT a.As_Of, h.Id, h.Client_Id, h.Asset, h.Date_Market_Value,
           CAST(a.As_Of - h.Date_Market_Value AS INTEGER) AS Days,
           CASE WHEN h.Asset = 'Stocks' THEN q.Stock_Price ELSE h.Market_Value END AS Market_Value
    FROM typed_holdings h
    JOIN typed_quotes q ON h.Date_Market_Value = q.Date
    CROSS JOIN as_of_dates a
),
today AS (
    SELECT a.As_Of,
           (SELECT max(q.Stock_Price) FROM typed_quotes q
            WHERE q.Date = (SELECT max(p.Date) FROM typed_quotes p WHERE p.Date <= a.As_Of)) AS Price
    FROM as_of_dates a
),
valued AS (
    SELECT *,
        CASE
            WHEN Asset = 'Stocks' THEN CAST((SELECT t.Price FROM today t WHERE t.As_Of = priced.As_Of) AS DECIMAL(38, 14))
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
    SELECT v.As_Of, c.Id AS Client_Id, c.Name, c.Surname,
           sum(v.Market_Value) AS Market_Value,
           sum(v.Current_Market_Value) AS Current_Market_Value
    FROM valued v
    JOIN holders c ON v.Client_Id = c.Id
    GROUP BY v.As_Of, c.Id, c.Name, c.Surname
),
rounded AS (
    SELECT As_Of, Client_Id, Name, Surname, Market_Value,
           round(Current_Market_Value, 2) AS Current_Market_Value,
           round(round(Current_Market_Value, 2) - Market_Value, 2) AS Absolute_Change
    FROM totals
)
SELECT As_Of, Client_Id, Name, Surname,
       Market_Value::DOUBLE AS Market_Value,
       Current_Market_Value::DOUBLE AS Current_Market_Value,
       Absolute_Change::DOUBLE AS Absolute_Assets_Value_Fluctuation,
       CASE WHEN Market_Value <> 0 THEN
            (CASE WHEN (Absolute_Change < 0) <> (Market_Value < 0) THEN -1 ELSE 1 END)
            * ((2 * abs(CAST(Absolute_Change * 100 AS HUGEINT)) * 10000000000
                + abs(CAST(Market_Value * 1000000 AS HUGEINT)))
               // (2 * abs(CAST(Market_Value * 1000000 AS HUGEINT))))::DOUBLE / 10000
        END AS Percentage_Assets_Value_Fluctuation
FROM rounded
