-- Per owner id: what makes the base totals of the delivered and of the corrected report differ.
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
    SELECT r.*, CAST(DATE '2022-12-12' - r.Date_Market_Value AS INTEGER) AS Days,
           CASE WHEN r.Asset = 'Stocks' THEN p.Price ELSE r.Market_Value END AS Base
    FROM register r
    ASOF LEFT JOIN prices p ON r.Date_Market_Value >= p.Date
),
valued AS (
    SELECT *,
        CASE Asset
            WHEN 'Stocks' THEN CAST((SELECT arg_max(Price, Date) FROM prices WHERE Date <= DATE '2022-12-12') AS DECIMAL(38, 14))
            WHEN 'Savings' THEN CAST(Base * CAST(1 - CAST(0.00003 AS DECIMAL(8, 8)) * Days AS DECIMAL(15, 8)) AS DECIMAL(38, 14))
            WHEN 'Cars' THEN CAST(Base * CAST(1 - CAST(0.004 AS DECIMAL(8, 8)) * Days AS DECIMAL(15, 8)) AS DECIMAL(38, 14))
            WHEN 'Property' THEN CAST(Base * CAST(1 + CAST(0.0015 AS DECIMAL(8, 8)) * Days AS DECIMAL(15, 8)) AS DECIMAL(38, 14))
        END AS Current
    FROM based
),
assets AS (
    SELECT v.*, Base IS NOT NULL AND Current IS NOT NULL AS Is_Valued FROM valued v WHERE Client_Id IN (SELECT Id FROM holders)
),
typed_quotes AS (
    SELECT TRY_CAST(trim(Date, ' ') AS DATE) AS Date, CAST(Stock_Price AS DECIMAL(22, 6)) AS Price
    FROM stock_quotes
    WHERE regexp_full_match(trim(Date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
),
reported AS (
    SELECT h.Client_Id, h.Id,
           CASE WHEN h.Asset = 'Stocks' THEN q.Price ELSE h.Market_Value END AS Base,
           CASE WHEN a.Asset IS DISTINCT FROM h.Asset OR a.Client_Id IS DISTINCT FROM h.Client_Id
                  OR a.Market_Value IS DISTINCT FROM h.Market_Value OR a.Date_Market_Value IS DISTINCT FROM h.Date_Market_Value
                THEN 'superseded' WHEN NOT a.Is_Valued THEN 'unvalued' ELSE 'remaining' END AS Cause
    FROM typed_holdings h
    JOIN typed_quotes q ON h.Date_Market_Value = q.Date
    JOIN holders c ON c.Id = h.Client_Id
    LEFT JOIN assets a ON a.Id = h.Id
),
kept AS (
    SELECT Client_Id, Id, max(Base) AS Base FROM reported WHERE Cause = 'remaining' GROUP BY Client_Id, Id
),
parts AS (
    SELECT Client_Id, 'reported' AS Part, Base AS Value FROM reported
    UNION ALL SELECT Client_Id, Cause, Base FROM reported
    UNION ALL SELECT Client_Id, 'remaining', -Base FROM kept
    UNION ALL SELECT Client_Id, 'corrected', Base FROM assets WHERE Is_Valued
    UNION ALL SELECT Client_Id, 'unquoted', Base FROM assets
              WHERE Is_Valued AND Id NOT IN (SELECT Id FROM kept WHERE Base IS NOT NULL)
    UNION ALL SELECT Client_Id, 'corrected', NULL FROM assets
)
SELECT Client_Id,
       coalesce(sum(Value) FILTER (Part = 'reported'), 0)::DOUBLE AS Reported_Value,
       coalesce(sum(Value) FILTER (Part = 'superseded'), 0)::DOUBLE AS Superseded_Value,
       coalesce(sum(Value) FILTER (Part = 'unvalued'), 0)::DOUBLE AS Unvalued_Value,
       coalesce(sum(Value) FILTER (Part = 'remaining'), 0)::DOUBLE AS Repeated_Value,
       coalesce(sum(Value) FILTER (Part = 'unquoted'), 0)::DOUBLE AS Unquoted_Value,
       coalesce(sum(Value) FILTER (Part = 'corrected'), 0)::DOUBLE AS Corrected_Value
FROM parts
GROUP BY Client_Id
