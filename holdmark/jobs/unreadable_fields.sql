-- Every text of a typed field that holds something but can't be read as a number or date, with its row count.
WITH fields AS (
    SELECT 'holdings' AS Source, 'Market_Value' AS Field, Market_Value AS Text FROM holdings
    UNION ALL SELECT 'holdings', 'Date_Market_Value', Date_Market_Value FROM holdings
    UNION ALL SELECT 'stock_quotes', 'Date', Date FROM stock_quotes
    UNION ALL SELECT 'stock_quotes', 'Interest_Rate', Interest_Rate FROM stock_quotes
)
SELECT Source, Field, Text, count(*)::BIGINT AS Row_Count
FROM fields
WHERE trim(Text, ' ') <> ''
  AND CASE WHEN Field IN ('Market_Value', 'Interest_Rate')
           THEN NOT regexp_full_match(trim(Text, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
           ELSE NOT regexp_full_match(trim(Text, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                OR TRY_CAST(trim(Text, ' ') AS DATE) IS NULL END
GROUP BY ALL
