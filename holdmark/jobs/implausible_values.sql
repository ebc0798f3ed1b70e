-- Recorded values more than three times the distance of the quartiles beyond them, per kind.
WITH typed_holdings AS (
    SELECT
        Id,
        Client_Id,
        Asset,
        CASE WHEN regexp_full_match(trim(Market_Value, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
             THEN TRY_CAST(trim(Market_Value, ' ') AS DOUBLE) END AS Market_Value,
        CASE WHEN regexp_full_match(trim(Date_Market_Value, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN TRY_CAST(trim(Date_Market_Value, ' ') AS DATE) END AS Date_Market_Value
    FROM holdings
),
quartiles AS (
    SELECT Asset,
           quantile_disc(Market_Value::DECIMAL(30, 6), 0.25) AS Q1,
           quantile_disc(Market_Value::DECIMAL(30, 6), 0.75) AS Q3
    FROM typed_holdings
    WHERE Asset IN ('Savings', 'Cars', 'Property') AND Market_Value IS NOT NULL
    GROUP BY Asset
),
usual AS (
    SELECT Asset, (Q1 - 3 * (Q3 - Q1))::DOUBLE AS Lowest_Usual, (Q3 + 3 * (Q3 - Q1))::DOUBLE AS Highest_Usual FROM quartiles
)
SELECT h.Id, h.Client_Id, h.Asset, h.Date_Market_Value, h.Market_Value, u.Lowest_Usual, u.Highest_Usual
FROM typed_holdings h JOIN usual u ON h.Asset = u.Asset
WHERE h.Market_Value < u.Lowest_Usual OR h.Market_Value > u.Highest_Usual
