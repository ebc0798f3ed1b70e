-- Holdings without a valued row, with the first reason: no owner, no valid date, no quote that day.
WITH typed_quotes AS (
    SELECT CASE WHEN regexp_full_match(trim(Date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_CAST(trim(Date, ' ') AS DATE) END AS Date
    FROM stock_quotes
),
checked AS (
    SELECT h.*,
           CASE WHEN regexp_full_match(trim(h.Date_Market_Value, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_CAST(trim(h.Date_Market_Value, ' ') AS DATE) END AS Typed_Date
    FROM holdings h
)
SELECT Id, Client_Id, Asset, Market_Value, Date_Market_Value,
       CASE
           WHEN NOT EXISTS (SELECT 1 FROM holders c WHERE c.Id = checked.Client_Id) THEN 'no_owner'
           WHEN Typed_Date IS NULL THEN 'no_date'
           WHEN NOT EXISTS (SELECT 1 FROM typed_quotes q WHERE q.Date = checked.Typed_Date) THEN 'no_quote'
       END AS Reason
FROM checked
WHERE Reason IS NOT NULL
