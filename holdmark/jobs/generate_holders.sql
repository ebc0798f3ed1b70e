-- Synthetic holders 1..n (n = rows of holders), seed 42: pair index ((id - 1) * 43 + 98) mod 100
-- over the 10 x 10 default name lists; 43 and 98 are the step and offset the seed gives.
WITH ids AS (
    SELECT i.range AS id FROM (SELECT count(*) AS n FROM holders) c, range(1, c.n + 1) i
),
indexed AS (
    SELECT id, ((id - 1) * 43 + 98) % 100 AS pair FROM ids
)
SELECT id AS Id,
       ['Ava', 'Bruno', 'Celia', 'Dario', 'Edda', 'Farid', 'Greta', 'Hana', 'Ivo', 'Jule'][1 + pair // 10] AS Name,
       ['Alder', 'Birch', 'Cedar', 'Dunes', 'Ember', 'Fjord', 'Grove', 'Heath', 'Isles', 'Juniper'][1 + pair % 10] AS Surname
FROM indexed
