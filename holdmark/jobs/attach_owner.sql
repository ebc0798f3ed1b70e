-- Holdings paired with every holder row of their owner id.
SELECT h.Id AS Asset_Id, h.Client_Id, c.Name, c.Surname, h.Asset, h.Market_Value, h.Date_Market_Value
FROM holdings h
JOIN holders c ON h.Client_Id = c.Id
