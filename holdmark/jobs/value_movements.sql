-- Per owner id: values on 2021-12-31 and 2022-12-12, and what made the difference.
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
opening AS (
    SELECT r.Id, r.Client_Id, r.Asset, r.Date_Market_Value,
        coalesce(CASE r.Asset
            WHEN 'Stocks' THEN CAST((SELECT arg_max(Price, Date) FROM prices WHERE Date <= DATE '2021-12-31') AS DECIMAL(38, 14))
            WHEN 'Savings' THEN CAST(r.Market_Value * CAST(1 - CAST(0.00003 AS DECIMAL(8, 8)) * CAST(DATE '2021-12-31' - r.Date_Market_Value AS INTEGER) AS DECIMAL(15, 8)) AS DECIMAL(38, 14))
            WHEN 'Cars' THEN CAST(r.Market_Value * CAST(1 - CAST(0.004 AS DECIMAL(8, 8)) * CAST(DATE '2021-12-31' - r.Date_Market_Value AS INTEGER) AS DECIMAL(15, 8)) AS DECIMAL(38, 14))
            WHEN 'Property' THEN CAST(r.Market_Value * CAST(1 + CAST(0.0015 AS DECIMAL(8, 8)) * CAST(DATE '2021-12-31' - r.Date_Market_Value AS INTEGER) AS DECIMAL(15, 8)) AS DECIMAL(38, 14))
        END, 0) AS Value
    FROM (
        SELECT * FROM typed_holdings WHERE Date_Market_Value <= DATE '2021-12-31'
        QUALIFY row_number() OVER (
            PARTITION BY Id
            ORDER BY Date_Market_Value DESC, Market_Value DESC NULLS LAST, Client_Id DESC NULLS LAST, Asset DESC NULLS LAST) = 1
    ) r
    WHERE r.Asset IN ('Stocks', 'Savings', 'Cars', 'Property')
),
closing AS (
    SELECT r.Id, r.Client_Id, r.Asset, r.Date_Market_Value,
        coalesce(CASE r.Asset
            WHEN 'Stocks' THEN CAST((SELECT arg_max(Price, Date) FROM prices WHERE Date <= DATE '2022-12-12') AS DECIMAL(38, 14))
            WHEN 'Savings' THEN CAST(r.Market_Value * CAST(1 - CAST(0.00003 AS DECIMAL(8, 8)) * CAST(DATE '2022-12-12' - r.Date_Market_Value AS INTEGER) AS DECIMAL(15, 8)) AS DECIMAL(38, 14))
            WHEN 'Cars' THEN CAST(r.Market_Value * CAST(1 - CAST(0.004 AS DECIMAL(8, 8)) * CAST(DATE '2022-12-12' - r.Date_Market_Value AS INTEGER) AS DECIMAL(15, 8)) AS DECIMAL(38, 14))
            WHEN 'Property' THEN CAST(r.Market_Value * CAST(1 + CAST(0.0015 AS DECIMAL(8, 8)) * CAST(DATE '2022-12-12' - r.Date_Market_Value AS INTEGER) AS DECIMAL(15, 8)) AS DECIMAL(38, 14))
        END, 0) AS Value
    FROM (
        SELECT * FROM typed_holdings WHERE Date_Market_Value <= DATE '2022-12-12'
        QUALIFY row_number() OVER (
            PARTITION BY Id
            ORDER BY Date_Market_Value DESC, Market_Value DESC NULLS LAST, Client_Id DESC NULLS LAST, Asset DESC NULLS LAST) = 1
    ) r
    WHERE r.Asset IN ('Stocks', 'Savings', 'Cars', 'Property')
),
movements AS (
    SELECT Client_Id, 'Opening_Value' AS Movement, Value FROM opening
    UNION ALL
    SELECT Client_Id, 'Closing_Value', Value FROM closing
    UNION ALL
    SELECT Client_Id, 'Added', Value FROM closing c
    WHERE NOT EXISTS (SELECT 1 FROM opening o WHERE o.Id = c.Id AND o.Client_Id IS NOT DISTINCT FROM c.Client_Id)
    UNION ALL
    SELECT Client_Id, 'Removed', Value FROM opening o
    WHERE NOT EXISTS (SELECT 1 FROM closing c WHERE o.Id = c.Id AND o.Client_Id IS NOT DISTINCT FROM c.Client_Id)
    UNION ALL
    SELECT c.Client_Id,
           CASE WHEN o.Asset = 'Stocks' AND c.Asset = 'Stocks' THEN 'Price_Change'
                WHEN EXISTS (SELECT 1 FROM typed_holdings h
                             WHERE h.Id = c.Id AND h.Date_Market_Value > DATE '2021-12-31' AND h.Date_Market_Value <= DATE '2022-12-12')
                THEN 'Revaluation_Change'
                ELSE 'Rate_Change' END,
           c.Value - o.Value
    FROM closing c JOIN opening o ON o.Id = c.Id AND o.Client_Id IS NOT DISTINCT FROM c.Client_Id
)
SELECT Client_Id,
       coalesce(sum(Value) FILTER (Movement = 'Opening_Value'), 0)::DOUBLE AS Opening_Value,
       coalesce(sum(Value) FILTER (Movement = 'Added'), 0)::DOUBLE AS Added,
       coalesce(sum(Value) FILTER (Movement = 'Removed'), 0)::DOUBLE AS Removed,
       coalesce(sum(Value) FILTER (Movement = 'Price_Change'), 0)::DOUBLE AS Price_Change,
       coalesce(sum(Value) FILTER (Movement = 'Revaluation_Change'), 0)::DOUBLE AS Revaluation_Change,
       coalesce(sum(Value) FILTER (Movement = 'Rate_Change'), 0)::DOUBLE AS Rate_Change,
       coalesce(sum(Value) FILTER (Movement = 'Closing_Value'), 0)::DOUBLE AS Closing_Value
FROM movements
GROUP BY Client_Id
