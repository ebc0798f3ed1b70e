-- Per owner id: the report over assets, each once at its latest valuation, as of 2022-12-12.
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
register AS (
    SELECT * FROM typed_holdings
    QUALIFY row_number() OVER (
        PARTITION BY Id
        ORDER BY Date_Market_Value DESC NULLS LAST, Market_Value DESC NULLS LAST,
                 Client_Id DESC NULLS LAST, Asset DESC NULLS LAST) = 1
),
based AS (
    SELECT r.Client_Id, r.Asset,
           CAST(DATE '2022-12-12' - r.Date_Market_Value AS INTEGER) AS Days,
           CASE WHEN r.Asset = 'Stocks' THEN p.Price ELSE r.Market_Value END AS Base
    FROM register r
    ASOF LEFT JOIN prices p ON r.Date_Market_Value >= p.Date
),
valued AS (
    SELECT Client_Id, Base,
        CASE Asset
            WHEN 'Stocks' THEN CAST((SELECT arg_max(Price, Date) FROM prices WHERE Date <= DATE '2022-12-12') AS DECIMAL(38, 14))
            WHEN 'Savings' THEN CAST(Base * CAST(1 - CAST(0.00003 AS DECIMAL(8, 8)) * Days AS DECIMAL(15, 8)) AS DECIMAL(38, 14))
            WHEN 'Cars' THEN CAST(Base * CAST(1 - CAST(0.004 AS DECIMAL(8, 8)) * Days AS DECIMAL(15, 8)) AS DECIMAL(38, 14))
            WHEN 'Property' THEN CAST(Base * CAST(1 + CAST(0.0015 AS DECIMAL(8, 8)) * Days AS DECIMAL(15, 8)) AS DECIMAL(38, 14))
        END AS Current
    FROM based
),
totals AS (
    SELECT Client_Id,
           sum(Base) FILTER (Base IS NOT NULL AND Current IS NOT NULL) AS Market_Value,
           round(sum(Current) FILTER (Base IS NOT NULL AND Current IS NOT NULL), 2) AS Current_Market_Value,
           count(*) FILTER (Base IS NOT NULL AND Current IS NOT NULL) AS Valued_Assets,
           count(*) FILTER (Base IS NULL OR Current IS NULL) AS Unvalued_Assets
    FROM valued
    WHERE Client_Id IN (SELECT Id FROM holders)
    GROUP BY Client_Id
),
changed AS (
    SELECT *, round(Current_Market_Value - Market_Value, 2) AS Absolute_Change FROM totals
)
SELECT Client_Id,
       Market_Value::DOUBLE AS Market_Value,
       Current_Market_Value::DOUBLE AS Current_Market_Value,
       Absolute_Change::DOUBLE AS Absolute_Assets_Value_Fluctuation,
       CASE WHEN Market_Value <> 0 THEN
            (CASE WHEN (Absolute_Change < 0) <> (Market_Value < 0) THEN -1 ELSE 1 END)
            * ((2 * abs(CAST(Absolute_Change * 100 AS HUGEINT)) * 10000000000
                + abs(CAST(Market_Value * 1000000 AS HUGEINT)))
               // (2 * abs(CAST(Market_Value * 1000000 AS HUGEINT))))::DOUBLE / 10000
       END AS Percentage_Assets_Value_Fluctuation,
       Valued_Assets, Unvalued_Assets
FROM changed
