-- Holdings typed: plain number text as numbers, exact yyyy-MM-dd text as dates.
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
)
SELECT Id, Client_Id, Asset, Market_Value::DOUBLE AS Market_Value, Date_Market_Value
FROM typed_holdings
