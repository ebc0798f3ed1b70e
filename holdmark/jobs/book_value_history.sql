-- Per day and kind: number and value of the assets in force, each at its own valuation of that day.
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
prices AS (
    SELECT TRY_CAST(trim(Date, ' ') AS DATE) AS Date, max(CAST(Stock_Price AS DECIMAL(22, 6))) AS Price
    FROM stock_quotes
    WHERE Stock_Price IS NOT NULL
      AND regexp_full_match(trim(Date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND TRY_CAST(trim(Date, ' ') AS DATE) IS NOT NULL
    GROUP BY 1
),
dated AS (
    SELECT * FROM typed_holdings
    WHERE Date_Market_Value <= DATE '2022-12-12'
    QUALIFY row_number() OVER (
        PARTITION BY Id, Date_Market_Value
        ORDER BY Market_Value DESC NULLS LAST, Client_Id DESC NULLS LAST, Asset DESC NULLS LAST) = 1
),
in_force AS (
    SELECT *, coalesce(lead(Date_Market_Value) OVER (PARTITION BY Id ORDER BY Date_Market_Value), DATE '2022-12-13') AS Until
    FROM dated
),
calendar AS (
    SELECT CAST(d AS DATE) AS Day FROM generate_series(DATE '2016-01-01', DATE '2022-12-12', INTERVAL 1 DAY) t(d)
),
priced AS (
    SELECT c.Day, p.Price FROM calendar c ASOF LEFT JOIN prices p ON c.Day >= p.Date
),
valued AS (
    SELECT d.Day, a.Asset,
        CASE a.Asset
            WHEN 'Stocks' THEN CAST(d.Price AS DECIMAL(38, 14))
            WHEN 'Savings' THEN CAST(a.Market_Value * CAST(1 - CAST(0.00003 AS DECIMAL(8, 8)) * CAST(d.Day - a.Date_Market_Value AS INTEGER) AS DECIMAL(15, 8)) AS DECIMAL(38, 14))
            WHEN 'Cars' THEN CAST(a.Market_Value * CAST(1 - CAST(0.004 AS DECIMAL(8, 8)) * CAST(d.Day - a.Date_Market_Value AS INTEGER) AS DECIMAL(15, 8)) AS DECIMAL(38, 14))
            WHEN 'Property' THEN CAST(a.Market_Value * CAST(1 + CAST(0.0015 AS DECIMAL(8, 8)) * CAST(d.Day - a.Date_Market_Value AS INTEGER) AS DECIMAL(15, 8)) AS DECIMAL(38, 14))
        END AS Value
    FROM in_force a
    JOIN priced d ON d.Day >= a.Date_Market_Value AND d.Day < a.Until
    WHERE a.Asset IN ('Stocks', 'Savings', 'Cars', 'Property')
)
SELECT Day, Asset, count(*) AS Assets, sum(Value)::DOUBLE AS Value
FROM valued
GROUP BY Day, Asset
