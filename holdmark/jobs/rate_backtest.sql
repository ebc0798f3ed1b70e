-- Per rate-valued kind: what the rates predicted for assets valued again, and what was recorded.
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
valuations AS (
    SELECT Id, Asset, Date_Market_Value AS Day, max(Market_Value) AS Value
    FROM typed_holdings
    WHERE Asset IN ('Savings', 'Cars', 'Property') AND Date_Market_Value IS NOT NULL AND Market_Value IS NOT NULL
    GROUP BY ALL
),
pairs AS (
    SELECT Asset, Value AS Later,
           lag(Value) OVER asset AS Earlier,
           CAST(Day - lag(Day) OVER asset AS INTEGER) AS Days
    FROM valuations
    WINDOW asset AS (PARTITION BY Id, Asset ORDER BY Day)
),
sums AS (
    SELECT Asset, count(*) AS Pairs, sum(Later) AS Later, sum(Earlier) AS Earlier,
           sum(CAST(Earlier * Days AS DECIMAL(29, 6))) AS Value_Days
    FROM pairs
    WHERE Earlier IS NOT NULL
    GROUP BY Asset
)
SELECT Asset, Pairs, Later::DOUBLE AS Recorded_Value,
       (CAST(Earlier AS DECIMAL(38, 14))
        + CAST(CAST(CASE Asset WHEN 'Savings' THEN -0.00003 WHEN 'Cars' THEN -0.004 ELSE 0.0015 END AS DECIMAL(8, 8))
               * CAST(Value_Days AS DECIMAL(29, 6)) AS DECIMAL(38, 14)))::DOUBLE AS Expected_Value,
       CASE WHEN Value_Days <> 0 THEN (Later - Earlier)::DOUBLE / Value_Days::DOUBLE END AS Observed_Rate
FROM sums
