-- Kind texts other than exactly Stocks, Savings, Cars or Property, NULL included, with row counts.
SELECT Asset, count(*)::BIGINT AS Row_Count
FROM holdings
WHERE Asset IS NULL OR Asset NOT IN ('Stocks', 'Savings', 'Cars', 'Property')
GROUP BY Asset
