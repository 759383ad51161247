-- Goods receipts and received quantity per supplier code, each receipt counted once.
-- date_from and date_to limit the receipt date; without them all receipts count, undated ones too.
WITH receipts AS (
  SELECT DISTINCT suplier, ponum
  FROM rcv1
  WHERE NOT deleted
    AND (CAST(:date_from AS DATE) IS NULL OR podate >= CAST(:date_from AS DATE))
    AND (CAST(:date_to AS DATE) IS NULL OR podate <= CAST(:date_to AS DATE))
)
SELECT h.suplier AS supplier_code,
       count(DISTINCT h.ponum) AS receipts,
       count(l.ponum) AS lines,
       sum(l.qrcv) AS received
FROM receipts h
LEFT JOIN rcv2 l ON l.ponum = h.ponum AND NOT l.deleted
GROUP BY h.suplier
