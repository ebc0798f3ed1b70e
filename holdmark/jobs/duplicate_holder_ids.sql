-- Holder ids on more than one row, with row count and distinct (Name, Surname) count, NULL a value.
SELECT Id, sum(n)::BIGINT AS Row_Count, count(*)::BIGINT AS Variant_Count
FROM (SELECT Id, Name, Surname, count(*) AS n FROM holders GROUP BY Id, Name, Surname)
GROUP BY Id
HAVING sum(n) > 1
