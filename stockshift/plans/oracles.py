"""DuckDB SQL stating what several jobs return, used as tests of the jobs.

Each constant is a standalone query over the extract and ERP tables
registered as views under their own names.  File order is the scan order of
the view (``row_number() OVER ()`` on a single-file table).
"""

from __future__ import annotations

# Shared CTE: live receipt headers with their picking fields.
_RECEIPT_HEADERS = """
rh AS (SELECT *, row_number() OVER () AS record FROM rcv1),
rv AS (
  SELECT record, ponum, CAST(trim(ponum) AS BIGINT) AS id, 'WH/IN/' || ponum AS name,
         CASE WHEN regexp_full_match(trim(suplier), '[0-9]+') THEN TRY_CAST(trim(suplier) AS BIGINT) END AS partner_id,
         podate
  FROM rh WHERE NOT deleted AND regexp_full_match(trim(ponum), '[0-9]+')),
rd AS (SELECT id, name, partner_id, podate, min(record) AS first_record FROM rv GROUP BY ALL),
rp AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY first_record) AS rn FROM rd) WHERE rn = 1)
"""

# Shared CTE: return documents and the kept return pickings.
_RETURN_DOCS = """
th AS (SELECT *, row_number() OVER () AS record FROM retst1),
tv AS (
  SELECT record, rtnum, CAST(trim(rtnum) AS BIGINT) + 100000 AS id, 'RET/' || rtnum AS name,
         CASE WHEN regexp_full_match(trim(store), '[0-9]+') THEN TRY_CAST(trim(store) AS BIGINT) END + 10 AS location_id,
         rtdate AS date
  FROM th WHERE NOT deleted AND regexp_full_match(trim(rtnum), '[0-9]+')),
td AS (SELECT id, name, location_id, date, min(record) AS first_record FROM tv GROUP BY ALL),
tk AS (SELECT * FROM td WHERE location_id < 15 AND id NOT IN (SELECT id FROM rp)),
tp AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY first_record) AS rn FROM tk) WHERE rn = 1)
"""

# Shared CTE: class codes starting with M and their translated text.
_CLASS_CODES = """
mc AS (SELECT DISTINCT mclscode, translate(mclscode, 'ABCDEFGHM', '12345678') AS t
       FROM inv WHERE NOT deleted AND starts_with(mclscode, 'M')),
cats AS (SELECT TRY_CAST(t AS BIGINT) AS id, min(mclscode) AS name FROM mc
         WHERE regexp_full_match(t, '[0-9]+') AND TRY_CAST(t AS BIGINT) IS NOT NULL GROUP BY 1)
"""

CLASS_CODES_SQL = "SELECT DISTINCT mclscode FROM inv WHERE NOT deleted"

CATEGORIES_SQL = f"WITH {_CLASS_CODES} SELECT id, name FROM cats"

CATEGORY_REJECTS_SQL = f"""WITH {_CLASS_CODES}
SELECT mclscode, t AS translated FROM mc WHERE t <> '' AND NOT regexp_full_match(t, '[0-9]+')"""

STAGED_SUPPLIERS_SQL = """
WITH s AS (SELECT *, row_number() OVER () AS record FROM sup)
SELECT record, code, descr, CAST(0 AS DECIMAL(18,2)) AS valdord FROM s WHERE NOT deleted"""

OPENING_STOCK_SQL = "SELECT code AS id, qoh AS qty FROM inv WHERE NOT deleted AND qoh > 0"

SALES_LINES_SQL = """
SELECT norcp AS name, cuscode AS partner_id, ddate AS dateorder, norcp, flag, code
FROM till_journal WHERE NOT deleted AND flag IN ('PLU', 'RTN', 'D%1')"""

PURGED_ATTACHMENTS_SQL = """
SELECT id, name, url, res_model, create_date FROM attachments
WHERE url IS NULL OR NOT starts_with(url, '/web/content/')"""

IMAGE_FILES_BY_ID_SQL = """
SELECT path, CAST(regexp_extract(path, '([0-9]+)\\.jpg$', 1) AS BIGINT) AS id, length, content
FROM image_files WHERE length > 0 AND regexp_full_match(regexp_extract(path, '[^/]*$'), '[0-9]+\\.jpg')"""

ITEM_VENDOR_SQL = """
WITH i AS (SELECT *, row_number() OVER () AS record FROM inv),
s AS (SELECT *, row_number() OVER () AS record FROM sup),
sl AS (SELECT code, descr FROM (
         SELECT code, descr, row_number() OVER (PARTITION BY code ORDER BY record DESC) AS rn
         FROM s WHERE NOT deleted AND code IS NOT NULL) WHERE rn = 1)
SELECT i.record, i.code, substr(i.code, 1, 3) AS prefix, sl.descr AS vendor,
       CASE WHEN regexp_full_match(substr(i.code, 1, 3), '[0-9]+') THEN TRY_CAST(substr(i.code, 1, 3) AS BIGINT) END
         AS vendor_id
FROM i LEFT JOIN sl ON sl.code = substr(i.code, 1, 3) WHERE NOT i.deleted"""

ITEM_CATEGORY_SQL = f"""
WITH {_CLASS_CODES}, i AS (SELECT *, row_number() OVER () AS record FROM inv)
SELECT i.record, i.code, i.mclscode, c.id AS category_id
FROM i LEFT JOIN cats c ON c.name = i.mclscode WHERE NOT i.deleted"""

SHORT_DELIVERIES_SQL = """
WITH h AS (SELECT DISTINCT ponum, CAST(trim(ponum) AS BIGINT) AS id FROM rcv1
           WHERE NOT deleted AND regexp_full_match(trim(ponum), '[0-9]+')),
l AS (SELECT r.qty, r.qrcv, h.id FROM rcv2 r JOIN h ON r.ponum = h.ponum WHERE NOT r.deleted)
SELECT id, count(*) AS lines, CAST(sum(qty) AS DECIMAL(28,2)) AS ordered, CAST(sum(qrcv) AS DECIMAL(28,2)) AS received,
       count(*) FILTER (WHERE qrcv < qty) AS short_lines, count(*) FILTER (WHERE qrcv > qty) AS over_lines
FROM l GROUP BY id HAVING bool_or(qty IS DISTINCT FROM qrcv)"""

DANGLING_REFERENCES_SQL = """
SELECT 'rcv1.suplier' AS check_name, count(*) AS row_count FROM rcv1
  WHERE NOT deleted AND (suplier IS NULL OR suplier NOT IN (SELECT code FROM sup WHERE NOT deleted AND code IS NOT NULL))
UNION ALL SELECT 'rcv2.ponum', count(*) FROM rcv2
  WHERE NOT deleted AND (ponum IS NULL OR ponum NOT IN (SELECT ponum FROM rcv1 WHERE NOT deleted AND ponum IS NOT NULL))
UNION ALL SELECT 'rcv2.invcode', count(*) FROM rcv2
  WHERE NOT deleted AND (invcode IS NULL OR invcode NOT IN (SELECT code FROM inv WHERE NOT deleted AND code IS NOT NULL))
UNION ALL SELECT 'retst1.store', count(*) FROM retst1
  WHERE NOT deleted AND (store IS NULL OR store NOT IN (SELECT code FROM store WHERE NOT deleted AND code IS NOT NULL))
UNION ALL SELECT 'retst2.rtnum', count(*) FROM retst2
  WHERE NOT deleted AND (rtnum IS NULL OR rtnum NOT IN (SELECT rtnum FROM retst1 WHERE NOT deleted AND rtnum IS NOT NULL))
UNION ALL SELECT 'retst2.invcode', count(*) FROM retst2
  WHERE NOT deleted AND (invcode IS NULL OR invcode NOT IN (SELECT code FROM inv WHERE NOT deleted AND code IS NOT NULL))
UNION ALL SELECT 'till_journal.code', count(*) FROM till_journal
  WHERE NOT deleted AND flag = 'PLU'
    AND (code IS NULL OR code NOT IN (SELECT code FROM inv WHERE NOT deleted AND code IS NOT NULL))"""

WAREHOUSES_SQL = """
WITH s AS (SELECT *, row_number() OVER () AS record FROM store),
g AS (SELECT *, CAST(trim(code) AS BIGINT) + 1 AS id FROM s WHERE NOT deleted AND regexp_full_match(trim(code), '[0-9]+')),
f AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY record) AS rn FROM g)
SELECT id, descr AS name, substr(nickname, 2, 4) AS code, 'ship_only' AS delivery_steps, 'one_step' AS reception_steps,
       CAST(1 AS BIGINT) AS lot_stock_id, CAST(11 AS BIGINT) AS view_location_id, CAST(1 AS BIGINT) AS company_id
FROM f WHERE rn = 1"""

RECEIPT_PICKINGS_SQL = f"""WITH {_RECEIPT_HEADERS}
SELECT id, name, partner_id, CAST(podate AS TIMESTAMP) AS scheduled_date,
       TIMESTAMP '2024-01-01 00:00:00' AS date, TIMESTAMP '2024-01-01 00:00:00' AS create_date,
       CAST(8 AS BIGINT) AS location_id, CAST(13 AS BIGINT) AS location_dest_id, CAST(1 AS BIGINT) AS picking_type_id,
       CAST(1 AS BIGINT) AS company_id, 'direct' AS move_type, 'draft' AS state, '1' AS priority, true AS is_locked
FROM rp"""

RETURN_PICKINGS_SQL = f"""WITH {_RECEIPT_HEADERS}, {_RETURN_DOCS}
SELECT id, 'RET/' || CAST(id AS VARCHAR) AS name, CAST(13 AS BIGINT) AS location_id, location_id AS location_dest_id,
       CAST(date AS TIMESTAMP) AS scheduled_date, CAST(NULL AS BIGINT) AS partner_id, CAST(5 AS BIGINT) AS picking_type_id,
       CAST(1 AS BIGINT) AS company_id, 'direct' AS move_type
FROM tp"""

NEXT_PICKING_ID_SQL = f"""WITH {_RECEIPT_HEADERS}, {_RETURN_DOCS}
SELECT max(id) + 10 AS next_id FROM (SELECT id FROM rp UNION ALL SELECT id FROM tp)"""

RECEIPT_CALENDAR_FLAT_SQL = f"""WITH {_RECEIPT_HEADERS}
SELECT id, strftime(CAST(podate AS TIMESTAMP), '%y%m') AS yymm,
       rpad(strftime(CAST(podate AS TIMESTAMP), '%B'), 9, ' ') AS month,
       strftime(CAST(podate AS TIMESTAMP), '%d-%m') AS tanggal, CAST(podate AS TIMESTAMP) AS tgl
FROM rp"""

DAILY_PARTNERS_FLAT_SQL = f"""WITH {_RECEIPT_HEADERS}, {_RETURN_DOCS},
p AS (SELECT id, CAST(podate AS TIMESTAMP) AS scheduled_date, partner_id FROM rp
      UNION ALL SELECT id, CAST(date AS TIMESTAMP), CAST(NULL AS BIGINT) FROM tp)
SELECT p.id, p.scheduled_date, strftime(p.scheduled_date, '%d/%b') AS day, p.partner_id, r.name AS partner
FROM p LEFT JOIN res_partner r ON r.id = p.partner_id"""

RETURN_REJECTS_SQL = f"""WITH {_RECEIPT_HEADERS}, {_RETURN_DOCS},
l AS (SELECT rtnum FROM retst2 WHERE NOT deleted),
pairs AS (SELECT tv.id, tv.name, tv.location_id, tv.date, l.rtnum AS lr FROM tv LEFT JOIN l ON l.rtnum = tv.rtnum)
SELECT id, name, location_id, date, count(lr) AS lines FROM pairs
WHERE id IN (SELECT id FROM rp) GROUP BY id, name, location_id, date"""

LOAD_SEQUENCE_SQL = """
WITH a AS (
  SELECT 1 AS t, 'sup' AS table_name, row_number() OVER () AS record, deleted FROM sup
  UNION ALL SELECT 2, 'retst1', row_number() OVER (), deleted FROM retst1
  UNION ALL SELECT 3, 'retst2', row_number() OVER (), deleted FROM retst2
  UNION ALL SELECT 4, 'store', row_number() OVER (), deleted FROM store
  UNION ALL SELECT 5, 'rcv1', row_number() OVER (), deleted FROM rcv1
  UNION ALL SELECT 6, 'rcv2', row_number() OVER (), deleted FROM rcv2
  UNION ALL SELECT 7, 'inv', row_number() OVER (), deleted FROM inv
  UNION ALL SELECT 8, 'till_journal', row_number() OVER (), deleted FROM till_journal)
SELECT table_name, record, row_number() OVER (ORDER BY t, record) AS nomor FROM a WHERE NOT deleted"""



# Unicode white space (the characters Java's (?U)\s matches), as an RE2 class
# and as a trim set.
_WS_CLASS = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_WS_CHARS = ("chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||"
             "chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||"
             "chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)")


def _size_regex() -> str:
    w, e = _WS_CLASS, r"\n?$"
    alts = [rf"{w}\p{{Nd}}{{2}}{e}", rf"{w}\p{{Nd}}{{2}}{w}", rf"{w}[^\p{{Nd}}]{e}"]
    for tok in ("S", "XL", "XXL", "XXXL"):
        alts += [rf"{w}{tok}{e}", rf"{w}{tok}{w}"]
    alts.append(rf"{w}d{e}")
    return "|".join(alts)


# Shared CTE: staged items, supplier names, categories, rollup rows, groups and members.
_CATALOGUE = f"""
ii AS (SELECT *, row_number() OVER () AS record FROM inv),
tok AS (SELECT *, coalesce(regexp_extract(desc1, '{_size_regex()}', 0), '') AS t FROM ii WHERE NOT deleted),
si AS (
  SELECT record, code, desc1, mclscode, sellprc, costprc, lqoh, qoh,
         CASE WHEN t = '' THEN '' ELSE trim(t, {_WS_CHARS}) END AS size, t FROM tok),
si2 AS (
  SELECT *, CASE WHEN t = '' OR size = '' THEN desc1 ELSE replace(desc1, size, '') END AS article,
         CASE WHEN t = '' THEN NULL
              ELSE CAST(greatest(coalesce(list_position(
                     list_concat(['ALL','01','2','3','4','5','O','S','M','L','XL'],
                                 list_transform(range(11, 46), lambda x: CAST(x AS VARCHAR))), size) - 1, 0), 0) AS INTEGER)
         END AS size_index
  FROM si),
ss AS (SELECT *, row_number() OVER () AS record FROM sup),
sl AS (SELECT code, descr FROM (
         SELECT code, descr, row_number() OVER (PARTITION BY code ORDER BY record DESC) AS rn
         FROM ss WHERE NOT deleted AND code IS NOT NULL) WHERE rn = 1),
{_CLASS_CODES.strip()},
ri AS (
  SELECT replace(si2.article, chr(39), '') AS article, sl.descr AS vendor,
         CASE WHEN regexp_full_match(substr(si2.code, 1, 3), '[0-9]+') THEN TRY_CAST(substr(si2.code, 1, 3) AS BIGINT) END
           AS vendor_id,
         c.id AS category_id, si2.sellprc AS list_price, si2.costprc AS standard_price,
         si2.record, si2.code, si2.desc1, si2.size, si2.size_index, si2.lqoh, si2.mclscode
  FROM si2 LEFT JOIN sl ON sl.code = substr(si2.code, 1, 3) LEFT JOIN cats c ON c.name = si2.mclscode),
g AS (
  SELECT article, vendor, vendor_id, category_id, list_price, standard_price,
         CASE WHEN regexp_full_match(min(code), '[0-9]+') THEN TRY_CAST(min(code) AS BIGINT) END AS id,
         sum(lqoh) AS onhand
  FROM ri GROUP BY ALL),
m AS (
  SELECT ri.*, g.id AS rollup_id FROM ri JOIN g
    ON ri.article IS NOT DISTINCT FROM g.article AND ri.vendor IS NOT DISTINCT FROM g.vendor
   AND ri.vendor_id IS NOT DISTINCT FROM g.vendor_id AND ri.category_id IS NOT DISTINCT FROM g.category_id
   AND ri.list_price IS NOT DISTINCT FROM g.list_price AND ri.standard_price IS NOT DISTINCT FROM g.standard_price),
nm AS (SELECT *, CASE WHEN regexp_full_match(code, '[0-9]+') THEN TRY_CAST(code AS BIGINT) END AS vid
       FROM m WHERE rollup_id IS NOT NULL AND code IS NOT NULL)
"""

STAGED_ITEMS_SQL = f"""WITH {_CATALOGUE}
SELECT record, code, desc1, mclscode, sellprc, costprc, lqoh, qoh, size, article, size_index, 0 AS categ_id FROM si2"""

SIZE_VALUES_SQL = f"""WITH {_CATALOGUE}
SELECT CAST(size_index AS BIGINT) AS id, min(size) AS name, CAST(1 AS BIGINT) AS attribute_id
FROM si2 WHERE size_index > 0 GROUP BY size_index"""

PRODUCT_TEMPLATES_SQL = f"""WITH {_CATALOGUE},
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY article ASC NULLS LAST,
        vendor ASC NULLS LAST, vendor_id ASC NULLS LAST, category_id ASC NULLS LAST, list_price ASC NULLS LAST,
        standard_price ASC NULLS LAST) AS rn FROM g WHERE id IS NOT NULL) WHERE rn = 1)
SELECT id, article AS name, list_price, NOT coalesce(onhand < 1, false) AS active,
       coalesce(CAST(category_id AS VARCHAR), 'None') AS description, 'product' AS type,
       CAST(1 AS BIGINT) AS categ_id, CAST(1 AS BIGINT) AS uom_id, CAST(1 AS BIGINT) AS uom_po_id,
       CAST(1 AS BIGINT) AS responsible_id, 'none' AS tracking, true AS sale_ok, true AS purchase_ok,
       true AS available_in_pos, 'no-message' AS sale_line_warn, 'no-message' AS purchase_line_warn
FROM w"""

PRODUCT_VARIANTS_SQL = f"""WITH {_CATALOGUE},
f AS (SELECT vid, code, row_number() OVER (PARTITION BY vid ORDER BY rollup_id, code, desc1 NULLS LAST,
        lqoh NULLS LAST, size_index NULLS LAST) AS rn FROM nm WHERE vid IS NOT NULL)
SELECT n.vid AS id, max(n.rollup_id) AS product_tmpl_id, any_value(f.code) AS default_code, true AS active,
       CAST(1 AS BIGINT) AS create_uid, CAST(1 AS BIGINT) AS write_uid
FROM nm n JOIN f ON f.vid = n.vid AND f.rn = 1 WHERE n.vid IS NOT NULL GROUP BY n.vid"""

TEMPLATE_SIZE_VALUES_SQL = f"""WITH {_CATALOGUE},
f AS (SELECT *, row_number() OVER (PARTITION BY vid ORDER BY rollup_id, code, desc1 NULLS LAST,
        lqoh NULLS LAST, size_index NULLS LAST) AS rn
      FROM nm WHERE vid IS NOT NULL AND size_index IS NOT NULL AND size_index <> 0)
SELECT vid AS id, CAST(size_index AS BIGINT) AS product_attribute_value_id, rollup_id AS product_tmpl_id
FROM f WHERE rn = 1"""

VARIANT_SIZE_LINKS_SQL = f"""WITH {_CATALOGUE}
SELECT DISTINCT vid AS product_product_id, CAST(size_index AS BIGINT) AS product_attribute_value_id
FROM nm WHERE vid IS NOT NULL AND size_index IS NOT NULL AND size_index <> 0"""

LINE_SIZE_LINKS_SQL = f"""WITH {_CATALOGUE}
SELECT DISTINCT rollup_id AS product_template_attribute_line_id, CAST(size_index AS BIGINT) AS product_attribute_value_id
FROM m WHERE rollup_id IS NOT NULL AND size_index IS NOT NULL AND size_index <> 0"""



ITEM_SALES_SUMMARY_SQL = """
WITH l AS (SELECT * FROM till_journal WHERE NOT deleted AND flag IN ('PLU', 'RTN') AND code IS NOT NULL),
a AS (SELECT code, count(*) FILTER (WHERE flag = 'PLU') AS sale_lines, count(*) FILTER (WHERE flag = 'RTN') AS return_lines,
             count(DISTINCT norcp) AS receipts, min(ddate) AS first_date, max(ddate) AS last_date FROM l GROUP BY code)
SELECT a.*, a.code IN (SELECT code FROM inv WHERE NOT deleted AND code IS NOT NULL) AS known_item FROM a"""

SUPPLIER_RECEIPTS_SQL = """
WITH h AS (SELECT DISTINCT suplier, ponum FROM rcv1 WHERE NOT deleted AND ponum IS NOT NULL),
p AS (SELECT ponum, count(*) AS n, sum(qty) AS q, sum(qrcv) AS r FROM rcv2 WHERE NOT deleted GROUP BY ponum)
SELECT h.suplier, count(*) AS receipts, CAST(coalesce(sum(p.n), 0) AS BIGINT) AS lines,
       CAST(sum(p.q) AS DECIMAL(28,2)) AS ordered, CAST(sum(p.r) AS DECIMAL(28,2)) AS received
FROM h LEFT JOIN p ON p.ponum = h.ponum GROUP BY h.suplier"""



# Shared CTEs: product variant ids, receipt lines with their load counter, and
# receipt lines classified into moves or rejects.
_VARIANT_IDS = "vids AS (SELECT DISTINCT vid AS id FROM nm WHERE vid IS NOT NULL)"
_RECEIPT_LINES = """
ls AS (SELECT *, row_number() OVER () AS record FROM rcv2),
lo AS (SELECT (SELECT count(*) FROM sup WHERE NOT deleted) + (SELECT count(*) FROM retst1 WHERE NOT deleted)
            + (SELECT count(*) FROM retst2 WHERE NOT deleted) + (SELECT count(*) FROM store WHERE NOT deleted)
            + (SELECT count(*) FROM rcv1 WHERE NOT deleted) AS off),
ln AS (SELECT ls.*, (SELECT off FROM lo) + row_number() OVER (ORDER BY record) AS nomor FROM ls WHERE NOT deleted),
rj AS (
  SELECT ln.nomor, ln.ponum, ln.invcode, ln.qty,
         CASE WHEN ln.ponum IS NULL OR ln.ponum NOT IN (SELECT ponum FROM rv) THEN 'no receipt'
              WHEN ln.invcode IS NULL OR NOT regexp_full_match(ln.invcode, '[0-9]+')
                   OR TRY_CAST(ln.invcode AS BIGINT) IS NULL
                   OR TRY_CAST(ln.invcode AS BIGINT) NOT IN (SELECT id FROM vids) THEN 'unknown item'
              WHEN ln.qty IS NULL THEN 'no quantity' END AS reason
  FROM ln)
"""
_VALID_ITEM = "regexp_full_match({c}, '[0-9]+') AND TRY_CAST({c} AS BIGINT) IN (SELECT id FROM vids)"

# Shared CTE: elements of the kept return documents that become moves.
_RETURN_ELEMENTS = """
tw AS (SELECT tv.* FROM tv JOIN tp ON tv.id = tp.id AND tv.name = tp.name
         AND tv.location_id IS NOT DISTINCT FROM tp.location_id AND tv.date IS NOT DISTINCT FROM tp.date),
tl AS (SELECT *, row_number() OVER () AS lrecord FROM retst2),
te AS (SELECT tw.id, tw.name, tw.date, tw.record AS hrecord, tl.lrecord, tl.invcode, tl.qty
       FROM tw JOIN tl ON tl.rtnum = tw.rtnum WHERE NOT tl.deleted),
tg AS (SELECT * FROM te WHERE regexp_full_match(invcode, '[0-9]+') AND TRY_CAST(invcode AS BIGINT) IN (SELECT id FROM vids)
         AND qty IS NOT NULL)
"""

RECEIPT_LINE_REJECTS_SQL = f"""WITH {_CATALOGUE}, {_VARIANT_IDS}, {_RECEIPT_HEADERS}, {_RECEIPT_LINES}
SELECT nomor, ponum, invcode, qty, reason FROM rj WHERE reason IS NOT NULL"""

RECEIPT_MOVES_SQL = f"""WITH {_CATALOGUE}, {_VARIANT_IDS}, {_RECEIPT_HEADERS}, {_RECEIPT_LINES}
SELECT rj.nomor AS id, rp.name, rp.id AS picking_id, CAST(rj.invcode AS BIGINT) AS product_id, rj.qty AS product_qty,
       CAST(2 AS DECIMAL(18,2)) AS product_uom_qty, CAST(8 AS BIGINT) AS location_id, CAST(12 AS BIGINT) AS location_dest_id,
       'draft' AS state, CAST(10 AS BIGINT) AS sequence, CAST(0 AS DECIMAL(18,2)) AS price_unit,
       'make to stock' AS procure_method, CAST(1 AS BIGINT) AS product_uom, CAST(1 AS BIGINT) AS picking_type_id,
       CAST(1 AS BIGINT) AS company_id, TIMESTAMP '2024-01-01 00:00:00' AS date,
       TIMESTAMP '2024-01-01 00:00:00' AS date_expected, TIMESTAMP '2024-01-01 00:00:00' AS create_date
FROM rj JOIN rp ON rp.id = CAST(trim(rj.ponum) AS BIGINT) WHERE rj.reason IS NULL"""

RETURN_MOVES_SQL = f"""WITH {_CATALOGUE}, {_VARIANT_IDS}, {_RECEIPT_HEADERS}, {_RETURN_DOCS}, {_RETURN_ELEMENTS}
SELECT CAST(1000000000000000 + row_number() OVER (ORDER BY id, lrecord, hrecord) - 1 AS BIGINT) AS id, name,
       id AS picking_id, CAST(invcode AS BIGINT) AS product_id, qty AS product_uom_qty,
       CAST(NULL AS DECIMAL(18,2)) AS product_qty, CAST(date AS TIMESTAMP) AS date, CAST(date AS TIMESTAMP) AS date_expected,
       CAST(8 AS BIGINT) AS location_id, CAST(12 AS BIGINT) AS location_dest_id, 'make_to_stock' AS procure_method,
       CAST(1 AS BIGINT) AS product_uom, CAST(1 AS BIGINT) AS company_id
FROM tg"""

_QUANTS = f"""
qh AS (SELECT ponum FROM rcv1 WHERE NOT deleted),
qs AS (SELECT CAST(l.invcode AS BIGINT) AS product_id, CAST(1 AS BIGINT) AS location_id, l.qrcv AS quantity,
              CAST(0 AS DECIMAL(18,2)) AS reserved_quantity
       FROM qh JOIN rcv2 l ON l.ponum = qh.ponum
       WHERE NOT l.deleted AND l.invcode IS NOT NULL AND {_VALID_ITEM.format(c="l.invcode")} AND l.qrcv IS NOT NULL)
"""

STOCK_QUANTS_SQL = f"WITH {_CATALOGUE}, {_VARIANT_IDS}, {_QUANTS} SELECT * FROM qs"

STOCK_ON_HAND_SQL = f"""WITH {_CATALOGUE}, {_VARIANT_IDS}, {_QUANTS},
o AS (SELECT CAST(code AS BIGINT) AS pid, sum(qoh) AS s FROM inv
      WHERE NOT deleted AND qoh > 0 AND regexp_full_match(code, '[0-9]+') GROUP BY 1),
q AS (SELECT product_id, sum(quantity) AS s FROM qs GROUP BY 1)
SELECT v.id AS product_id, CAST(coalesce(o.s, 0) AS DECIMAL(28,2)) AS opening,
       CAST(coalesce(q.s, 0) AS DECIMAL(28,2)) AS received,
       CAST(coalesce(o.s, 0) + coalesce(q.s, 0) AS DECIMAL(28,2)) AS on_hand
FROM vids v LEFT JOIN o ON o.pid = v.id LEFT JOIN q ON q.product_id = v.id"""

PRODUCTS_PER_VENDOR_SQL = f"""WITH {_CATALOGUE},
t AS (SELECT DISTINCT id FROM g WHERE id IS NOT NULL),
c AS (SELECT substr(CAST(id AS VARCHAR), 1, 1) AS prefix, count(*) AS n FROM t GROUP BY 1)
SELECT c.prefix, r.name, c.n FROM c LEFT JOIN res_partner r ON r.id = TRY_CAST(c.prefix AS BIGINT)"""

PRODUCTS_PER_VENDOR_PREFIX3_SQL = f"""WITH {_CATALOGUE},
t AS (SELECT DISTINCT id FROM g WHERE id IS NOT NULL),
c AS (SELECT substr(lpad(CAST(id AS VARCHAR), 11, '0'), 1, 3) AS prefix, count(*) AS n FROM t GROUP BY 1)
SELECT c.prefix, r.name, c.n FROM c LEFT JOIN res_partner r ON r.id = TRY_CAST(c.prefix AS BIGINT)"""

_SUPPLIER_SOURCE = """
ss2 AS (SELECT *, row_number() OVER () AS record FROM sup),
src AS (SELECT CAST(trim(code) AS BIGINT) AS id, descr, record FROM ss2
        WHERE NOT deleted AND regexp_full_match(trim(code), '[0-9]+') AND TRY_CAST(trim(code) AS BIGINT) IS NOT NULL),
sfirst AS (SELECT id, descr FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY record) AS rn FROM src) WHERE rn = 1),
slast AS (SELECT id, descr FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY record DESC) AS rn FROM src) WHERE rn = 1)
"""

IMPORT_SUPPLIERS_SQL = f"""WITH {_SUPPLIER_SOURCE}
SELECT p.id, replace(l.descr, chr(39), '') AS name, replace(l.descr, chr(39), '') AS display_name, p.company_id,
       p.create_date, p.supplier, p.active, p.write_uid
FROM res_partner p JOIN slast l ON l.id = p.id
UNION ALL SELECT id, name, display_name, company_id, create_date, supplier, active, write_uid
FROM res_partner WHERE id NOT IN (SELECT id FROM slast)
UNION ALL SELECT id, replace(descr, chr(39), ''), replace(descr, chr(39), ''), CAST(1 AS BIGINT),
       TIMESTAMP '2024-01-01 00:00:00', CAST(NULL AS BOOLEAN), CAST(NULL AS BOOLEAN), CAST(NULL AS BIGINT)
FROM slast WHERE id NOT IN (SELECT id FROM res_partner)"""

IMPORT_VENDORS_SQL = f"""WITH {_SUPPLIER_SOURCE}
SELECT id, name, display_name, supplier, CASE WHEN id IN (SELECT id FROM src) THEN true ELSE active END AS active,
       CASE WHEN id IN (SELECT id FROM src) THEN CAST(1 AS BIGINT) ELSE company_id END AS company_id,
       CASE WHEN id IN (SELECT id FROM src) THEN CAST(1 AS BIGINT) ELSE write_uid END AS write_uid,
       CAST(NULL AS VARCHAR) AS picking_warn, CAST(NULL AS VARCHAR) AS invoice_warn, CAST(NULL AS VARCHAR) AS purchase_warn
FROM res_partner
UNION ALL SELECT id, descr, descr, true, true, CAST(1 AS BIGINT), CAST(NULL AS BIGINT),
       'no-message', 'no-message', 'no-message'
FROM sfirst WHERE id NOT IN (SELECT id FROM res_partner)"""

VENDOR_PARTNERS_IGNORE_SQL = f"""WITH {_SUPPLIER_SOURCE}
SELECT id, name, display_name, supplier, active, company_id, write_uid, CAST(NULL AS VARCHAR) AS invoice_warn,
       CAST(NULL AS VARCHAR) AS invoice_warn_msg, CAST(NULL AS VARCHAR) AS picking_warn,
       CAST(NULL AS VARCHAR) AS picking_warn_msg, CAST(NULL AS VARCHAR) AS purchase_warn
FROM res_partner
UNION ALL SELECT id, descr, CAST(NULL AS VARCHAR), true, true, CAST(1 AS BIGINT), CAST(NULL AS BIGINT),
       'no-message', 'no-message', 'no-message', 'no-message', 'no-message'
FROM sfirst WHERE id NOT IN (SELECT id FROM res_partner)"""

PLACEHOLDER_PARTNERS_SQL = """
WITH ids AS (SELECT DISTINCT TRY_CAST(trim(suplier) AS BIGINT) AS id FROM rcv1
             WHERE NOT deleted AND regexp_full_match(trim(suplier), '[0-9]+') AND TRY_CAST(trim(suplier) AS BIGINT) IS NOT NULL)
SELECT id, name, display_name,
       CASE WHEN id IN (SELECT id FROM ids) THEN true ELSE supplier END AS supplier,
       CASE WHEN id IN (SELECT id FROM ids) THEN true ELSE active END AS active,
       CASE WHEN id IN (SELECT id FROM ids) THEN CAST(1 AS BIGINT) ELSE company_id END AS company_id,
       write_uid, CAST(NULL AS VARCHAR) AS invoice_warn, CAST(NULL AS VARCHAR) AS invoice_warn_msg,
       CAST(NULL AS VARCHAR) AS picking_warn, CAST(NULL AS VARCHAR) AS picking_warn_msg
FROM res_partner
UNION ALL SELECT id, 'nama' || CAST(id AS VARCHAR), CAST(NULL AS VARCHAR), true, true, CAST(1 AS BIGINT), CAST(NULL AS BIGINT),
       'no-message', 'no-message', 'no-message', 'no-message'
FROM ids WHERE id NOT IN (SELECT id FROM res_partner)"""

# Seed of internal locations (the site defaults): id, parent_path, insert names, update names.
SEED_LOCATIONS_SQL = """
WITH seed(id, parent_path, ins_name, ins_full, upd_name, upd_full) AS (VALUES
  (13, '', 'HEAD OFFICE', 'HO', 'HO', 'HO'),
  (12, '1/11/12/', 'ABC DEPAN', 'ABC DEPAN', 'ABC DEPAN', 'ABC DEPAN'),
  (11, '1/11/13/', 'ABC BELAKANG', 'ABC BELAKANG', 'ABC BELAKANG', 'ABC BELAKANG'),
  (14, '1/11/14/', 'ABC DRAMAGA', 'ABC DRAMAGA', 'ABC DRAMAGA', 'DRAMAGA'))
SELECT l.id, coalesce(s.upd_name, l.name) AS name, CASE WHEN s.id IS NULL THEN l.complete_name ELSE s.upd_full END AS complete_name,
       l.usage, l.location_id, l.active, CAST(NULL AS VARCHAR) AS parent_path
FROM stock_location l LEFT JOIN seed s ON s.id = l.id
UNION ALL SELECT CAST(id AS BIGINT), ins_name, ins_full, 'internal', CAST(NULL AS BIGINT), true, parent_path
FROM seed WHERE id NOT IN (SELECT id FROM stock_location)"""

_MATCHED = """
mh AS (SELECT *, row_number() OVER () AS record FROM rcv1),
mr AS (SELECT record, ponum, podate, 'WH/IN/' || ponum AS name,
              CASE WHEN regexp_full_match(trim(suplier), '[0-9]+') THEN TRY_CAST(trim(suplier) AS BIGINT) END AS partner_id
       FROM mh WHERE NOT deleted AND ponum IS NOT NULL),
mf AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY name ORDER BY record) AS rn FROM mr) WHERE rn = 1),
ml AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY name ORDER BY record DESC) AS rn FROM mr) WHERE rn = 1),
mp AS (SELECT CAST(10000000000 + dense_rank() OVER (ORDER BY mf.name) - 1 AS BIGINT) AS id, mf.name,
              ml.partner_id, CAST(mf.podate AS TIMESTAMP) AS scheduled_date
       FROM mf JOIN ml ON ml.name = mf.name)
"""

MATCH_PICKINGS_SQL = f"""WITH {_MATCHED}
SELECT id, name, partner_id, scheduled_date, 'assigned' AS state, CAST(1 AS BIGINT) AS picking_type_id,
       CAST(1 AS BIGINT) AS location_id, CAST(1 AS BIGINT) AS location_dest_id FROM mp"""

RECEIVED_MOVES_SQL = f"""WITH {_CATALOGUE}, {_VARIANT_IDS}, {_MATCHED},
rl AS (SELECT *, row_number() OVER () AS lrecord FROM rcv2),
re AS (SELECT ml.name, ml.podate, rl.lrecord, rl.invcode, rl.qrcv FROM ml JOIN rl ON rl.ponum = ml.ponum
       WHERE NOT rl.deleted AND rl.invcode IS NOT NULL AND {_VALID_ITEM.format(c="rl.invcode")} AND rl.qrcv IS NOT NULL)
SELECT CAST(2000000000000000 + row_number() OVER (ORDER BY re.name, re.lrecord) - 1 AS BIGINT) AS id, mp.id AS picking_id,
       'test' AS name, CAST(re.invcode AS BIGINT) AS product_id, re.qrcv AS quantity_done,
       CAST(re.podate AS TIMESTAMP) AS date, CAST(re.podate AS TIMESTAMP) AS date_expected,
       CAST(1 AS BIGINT) AS location_id, CAST(11 AS BIGINT) AS location_dest_id, CAST(1 AS BIGINT) AS product_uom
FROM re JOIN mp ON mp.name = re.name"""

TABLE_FRESHNESS_SQL = f"""WITH {_CATALOGUE}, {_VARIANT_IDS}, {_RECEIPT_HEADERS}, {_RECEIPT_LINES}, {_RETURN_DOCS},
{_RETURN_ELEMENTS},
rm AS (SELECT rj.nomor FROM rj JOIN rp ON rp.id = CAST(trim(rj.ponum) AS BIGINT) WHERE rj.reason IS NULL)
SELECT 'product_product' AS name, count(*) AS row_count, CAST(NULL AS TIMESTAMP) AS latest FROM vids
UNION ALL SELECT 'product_template', count(*), CAST(NULL AS TIMESTAMP) FROM (SELECT DISTINCT id FROM g WHERE id IS NOT NULL)
UNION ALL SELECT 'stock_picking', (SELECT count(*) FROM rp) + (SELECT count(*) FROM tp),
       CASE WHEN (SELECT count(*) FROM rp) > 0 THEN TIMESTAMP '2024-01-01 00:00:00' END
UNION ALL SELECT 'stock_move', (SELECT count(*) FROM rm) + (SELECT count(*) FROM tg),
       CASE WHEN (SELECT count(*) FROM rm) > 0 THEN TIMESTAMP '2024-01-01 00:00:00' END"""



PRODUCT_ROLLUP_SQL = f"""WITH {_CATALOGUE}
SELECT article, vendor, vendor_id, category_id, list_price, standard_price,
       CASE WHEN regexp_full_match(min(code), '[0-9]+') THEN TRY_CAST(min(code) AS BIGINT) END AS id,
       count(*) AS jm, list(size ORDER BY size) AS sizerange, sum(lqoh) AS onhand, min(mclscode) AS mclass,
       NOT coalesce(sum(lqoh) < 1, false) AS active, count(*) > 1 AS isvariant,
       list(struct_pack(barcode := code, attribut := size, desc1 := desc1, onhand := lqoh, attribute := size_index)
            ORDER BY code NULLS LAST, desc1 NULLS LAST, lqoh NULLS LAST, size_index NULLS LAST) AS product
FROM ri GROUP BY article, vendor, vendor_id, category_id, list_price, standard_price"""

RECEIPT_DOCUMENTS_SQL = f"""WITH {_CATALOGUE}, {_VARIANT_IDS}, {_RECEIPT_HEADERS}, {_RECEIPT_LINES},
pairs AS (SELECT rv.id, rv.name, rv.partner_id, rv.podate, l.ponum AS lp, l.invcode, l.nomor, l.qty
          FROM rv LEFT JOIN ln l ON l.ponum = rv.ponum)
SELECT id, name, partner_id, podate AS scheduled_date, CAST(8 AS BIGINT) AS location_id,
       CAST(12 AS BIGINT) AS location_dest_id,
       list(struct_pack(ponum := lp, product_id := invcode, id := nomor, qty := qty)
            ORDER BY nomor NULLS LAST, lp NULLS LAST, invcode NULLS LAST, qty NULLS LAST) AS lines
FROM pairs GROUP BY id, name, partner_id, podate"""

RETURN_DOCUMENTS_SQL = f"""WITH {_RECEIPT_HEADERS}, {_RETURN_DOCS},
rl AS (SELECT *, row_number() OVER () AS lrecord FROM retst2),
pairs AS (SELECT tv.id, tv.name, tv.location_id, tv.date, tv.record, l.lrecord, l.invcode, l.qty
          FROM tv LEFT JOIN rl l ON l.rtnum = tv.rtnum AND NOT l.deleted)
SELECT id, name, location_id, date,
       list(struct_pack(product_id := invcode, qty := qty) ORDER BY lrecord NULLS LAST, record) AS lines
FROM pairs GROUP BY id, name, location_id, date"""

MOVEMENT_REPORT_SQL = f"""WITH {_CATALOGUE}, {_VARIANT_IDS}, {_RECEIPT_HEADERS}, {_RECEIPT_LINES}, {_RETURN_DOCS},
{_RETURN_ELEMENTS},
tt AS (SELECT id, article FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY article ASC NULLS LAST,
         vendor ASC NULLS LAST, vendor_id ASC NULLS LAST, category_id ASC NULLS LAST, list_price ASC NULLS LAST,
         standard_price ASC NULLS LAST) AS rn FROM g WHERE id IS NOT NULL) WHERE rn = 1),
pk AS (SELECT id, name, partner_id, CAST(podate AS TIMESTAMP) AS sd, CAST(8 AS BIGINT) AS loc, CAST(13 AS BIGINT) AS dest
       FROM rp
       UNION ALL SELECT id, 'RET/' || CAST(id AS VARCHAR), CAST(NULL AS BIGINT), CAST(date AS TIMESTAMP),
       CAST(13 AS BIGINT), location_id FROM tp),
mv AS (SELECT rp.id AS picking_id, CAST(rj.invcode AS BIGINT) AS product_id, rj.qty AS product_qty
       FROM rj JOIN rp ON rp.id = CAST(trim(rj.ponum) AS BIGINT) WHERE rj.reason IS NULL
       UNION ALL SELECT id, CAST(invcode AS BIGINT), CAST(NULL AS DECIMAL(18,2)) FROM tg),
pr AS (SELECT pk.*, s.name AS source, d.name AS destination, r.name AS partner, strftime(pk.sd, '%d/%m') AS day
       FROM pk LEFT JOIN stock_location s ON s.id = pk.loc LEFT JOIN stock_location d ON d.id = pk.dest
       LEFT JOIN res_partner r ON r.id = pk.partner_id),
el AS (SELECT pr.name, pr.day, pr.source, pr.destination, pr.partner, mv.product_qty, tt.id AS tid, tt.article AS tname
       FROM pr LEFT JOIN mv ON mv.picking_id = pr.id LEFT JOIN tt ON tt.id = mv.product_id)
SELECT name, day, source, destination, partner, count(*) AS jml,
       list(struct_pack(name := tname, id := tid, qty := product_qty)
            ORDER BY tid NULLS LAST, product_qty NULLS LAST, tname NULLS LAST) AS lines
FROM el GROUP BY name, day, source, destination, partner"""



# Shared CTE: all pickings (receipts, then kept returns) with their fields.
_ALL_PICKINGS = """
pk AS (SELECT id, name, partner_id, CAST(podate AS TIMESTAMP) AS sd, CAST(8 AS BIGINT) AS loc, CAST(13 AS BIGINT) AS dest,
              CAST(1 AS BIGINT) AS ptype
       FROM rp
       UNION ALL SELECT id, 'RET/' || CAST(id AS VARCHAR), CAST(NULL AS BIGINT), CAST(date AS TIMESTAMP),
       CAST(13 AS BIGINT), location_id, CAST(5 AS BIGINT) FROM tp)
"""

RECEIVED_DOCUMENTS_SQL = """
WITH h AS (SELECT *, row_number() OVER () AS record FROM rcv1),
l AS (SELECT *, row_number() OVER () AS lrecord FROM rcv2),
pairs AS (SELECT h.record, h.ponum, h.podate, h.suplier, l.ponum AS lp, l.invcode, l.qrcv, l.lrecord
          FROM h LEFT JOIN l ON l.ponum = h.ponum AND NOT l.deleted WHERE NOT h.deleted)
SELECT record, CAST(1 AS BIGINT) AS location_id, CAST(11 AS BIGINT) AS location_dest_id,
       CASE WHEN regexp_full_match(trim(suplier), '[0-9]+') THEN TRY_CAST(trim(suplier) AS BIGINT) END AS partner_id,
       podate, 'WH/IN/' || ponum AS name,
       list(struct_pack(name := lp, product_id := invcode, date := podate, date_expected := podate,
                        picking_id := CAST(1 AS BIGINT), product_uom := CAST(1 AS BIGINT),
                        location_id := CAST(1 AS BIGINT), location_dest_id := CAST(1 AS BIGINT), quantity_done := qrcv)
            ORDER BY lrecord NULLS LAST) AS lines
FROM pairs GROUP BY record, ponum, podate, suplier"""

DAILY_PARTNERS_SQL = f"""WITH {_RECEIPT_HEADERS}, {_RETURN_DOCS}, {_ALL_PICKINGS}
SELECT pk.sd AS scheduled_date, strftime(pk.sd, '%d/%b') AS day, list(r.name ORDER BY pk.id) AS names
FROM pk LEFT JOIN res_partner r ON r.id = pk.partner_id GROUP BY pk.sd"""

RECEIPT_CALENDAR_SQL = f"""WITH {_RECEIPT_HEADERS},
c AS (SELECT strftime(CAST(podate AS TIMESTAMP), '%y%m') AS yymm,
             rpad(strftime(CAST(podate AS TIMESTAMP), '%B'), 9, ' ') AS month,
             strftime(CAST(podate AS TIMESTAMP), '%d-%m') AS tanggal, CAST(podate AS TIMESTAMP) AS tgl FROM rp)
SELECT yymm, month, list(struct_pack(tanggal := tanggal, tgl := tgl) ORDER BY tgl NULLS LAST, tanggal NULLS LAST) AS days
FROM c GROUP BY yymm, month"""

RETURNS_REPORT_SQL = f"""WITH {_CATALOGUE}, {_VARIANT_IDS}, {_RECEIPT_HEADERS}, {_RETURN_DOCS}, {_RETURN_ELEMENTS},
{_ALL_PICKINGS},
mv AS (SELECT id AS picking_id, CAST(invcode AS BIGINT) AS product_id FROM tg),
pr AS (SELECT pk.*, s.name AS source, d.name AS destination, r.name AS partner FROM pk
       LEFT JOIN stock_location s ON s.id = pk.loc LEFT JOIN stock_location d ON d.id = pk.dest
       LEFT JOIN res_partner r ON r.id = pk.partner_id WHERE starts_with(pk.name, 'RET'))
SELECT strftime(pr.sd, '%d/%m/%y') AS day, pr.partner, pr.source, pr.destination, pr.loc AS location_id, pr.id, pr.name,
       pr.ptype AS picking_type_id, pr.partner_id, CAST(1 AS BIGINT) AS company_id, CAST(NULL AS BIGINT) AS owner_id,
       CAST(NULL AS BIGINT) AS sale_id, list(struct_pack(id := mv.product_id) ORDER BY mv.product_id NULLS LAST) AS products
FROM pr LEFT JOIN mv ON mv.picking_id = pr.id
GROUP BY pr.sd, pr.partner, pr.source, pr.destination, pr.loc, pr.id, pr.name, pr.ptype, pr.partner_id"""

MOVEMENT_REPORT_VIA_VARIANTS_SQL = MOVEMENT_REPORT_SQL.replace(
    "LEFT JOIN tt ON tt.id = mv.product_id",
    "LEFT JOIN (SELECT vid, max(rollup_id) AS tmpl FROM nm WHERE vid IS NOT NULL GROUP BY vid) vv ON vv.vid = mv.product_id "
    "LEFT JOIN tt ON tt.id = vv.tmpl",
).replace("tt.id AS tid, tt.article AS tname", "vv.tmpl AS tid, tt.article AS tname")



SPLIT_ON_PATTERN_SQL = """
WITH i AS (SELECT *, row_number() OVER () AS record FROM inv),
t AS (SELECT record, desc1, coalesce(regexp_extract(desc1, '37|38', 0), '') AS size FROM i WHERE NOT deleted)
SELECT record, desc1, size, CASE WHEN size = '' THEN desc1 ELSE replace(desc1, size, '') END AS article FROM t"""

PREVIEW_STAGED_ITEMS_SQL = f"""WITH {_CATALOGUE}
SELECT record, desc1, size, article, size_index FROM si2 ORDER BY record LIMIT 100"""

DBF_SCAN_SQL = """
WITH i AS (SELECT *, row_number() OVER () AS record FROM inv)
SELECT record, code, desc1, mclscode, sellprc, costprc, lqoh, qoh FROM i WHERE NOT deleted"""

_TEMPLATE_WINNERS = """
tw2 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY article ASC NULLS LAST,
          vendor ASC NULLS LAST, vendor_id ASC NULLS LAST, category_id ASC NULLS LAST, list_price ASC NULLS LAST,
          standard_price ASC NULLS LAST) AS rn FROM g WHERE id IS NOT NULL) WHERE rn = 1)
"""

PRODUCT_TEMPLATES_ENRICHED_SQL = f"""WITH {_CATALOGUE}, {_TEMPLATE_WINNERS}
SELECT id, article AS name, list_price, standard_price, NOT coalesce(onhand < 1, false) AS active,
       CAST(coalesce(category_id, 1) AS BIGINT) AS categ_id, vendor_id,
       coalesce(CAST(category_id AS VARCHAR), 'None') AS description
FROM tw2"""

ATTRIBUTE_LINES_SQL = f"""WITH {_CATALOGUE}, {_TEMPLATE_WINNERS}
SELECT id, id AS product_tmpl_id, CAST(1 AS BIGINT) AS attribute_id FROM tw2"""

ATTACH_PRODUCT_IMAGES_SQL = f"""WITH {_CATALOGUE}, {_TEMPLATE_WINNERS},
p AS (SELECT id FROM tw2 WHERE coalesce(category_id, 1) = 7103),
f AS (SELECT path, content, regexp_extract(path, '[^/]*$') AS fname FROM image_files WHERE length > 0),
im AS (SELECT p.id, min(f.path) AS path FROM p JOIN f ON f.fname = CAST(p.id AS VARCHAR) || '.jpg' GROUP BY p.id)
SELECT im.id, im.path, to_base64(f.content) AS image, to_base64(f.content) AS image_medium
FROM im JOIN image_files f ON f.path = im.path"""

EXPORT_MOVEMENT_JSON_SQL = MOVEMENT_REPORT_SQL

EXPORT_MOVEMENT_SHEET_SQL = f"""WITH mr AS ({MOVEMENT_REPORT_SQL}),
named AS (SELECT name, day, source, destination, partner, jml,
                 list_filter(lines, lambda x: x.name IS NOT NULL) AS nl FROM mr),
flat AS (SELECT name, day, source, destination, partner, jml, unnest(nl) AS el FROM named WHERE len(nl) > 0)
SELECT name, day, source, destination, partner, jml, el.name AS product_name, el.id AS product_id, el.qty AS qty FROM flat
UNION ALL SELECT name, day, source, destination, partner, jml, CAST(NULL AS VARCHAR), CAST(NULL AS BIGINT),
       CAST(NULL AS DECIMAL(18,2)) FROM named WHERE len(nl) = 0"""

SALES_LINES_STREAM_SQL = SALES_LINES_SQL

STAGE_ITEMS_STREAM_SQL = f"""WITH {_CATALOGUE}
SELECT row_number() OVER (ORDER BY record) AS nomor, code, desc1, mclscode, sellprc, costprc, lqoh, qoh,
       size, article, size_index, 0 AS categ_id FROM si2"""



def _count(sql: str) -> str:
    return f"(SELECT count(*) FROM ({sql}))"


LOAD_RECEIPTS_SQL = f"""WITH {_CATALOGUE}, {_VARIANT_IDS}, {_RECEIPT_HEADERS}, {_RECEIPT_LINES},
rm AS (SELECT CAST(trim(ponum) AS BIGINT) AS picking_id, qty FROM rj WHERE reason IS NULL)
SELECT rp.id, rp.name, rp.partner_id, CAST(rp.podate AS TIMESTAMP) AS scheduled_date, count(rm.picking_id) AS moves,
       CAST(sum(rm.qty) AS DECIMAL(28,2)) AS qty
FROM rp LEFT JOIN rm ON rm.picking_id = rp.id GROUP BY rp.id, rp.name, rp.partner_id, rp.podate"""

LOAD_RETURNS_SQL = f"""WITH {_CATALOGUE}, {_VARIANT_IDS}, {_RECEIPT_HEADERS}, {_RETURN_DOCS}, {_RETURN_ELEMENTS}
SELECT tp.id, 'RET/' || CAST(tp.id AS VARCHAR) AS name, tp.location_id AS location_dest_id,
       CAST(tp.date AS TIMESTAMP) AS scheduled_date, count(tg.id) AS moves, CAST(sum(tg.qty) AS DECIMAL(28,2)) AS qty
FROM tp LEFT JOIN tg ON tg.id = tp.id GROUP BY tp.id, tp.location_id, tp.date"""

RESET_STOCK_DOCUMENTS_SQL = f"""
SELECT 'receipt_pickings' AS kind, {_count(RECEIPT_PICKINGS_SQL)} AS row_count
UNION ALL SELECT 'receipt_moves', {_count(RECEIPT_MOVES_SQL)}
UNION ALL SELECT 'return_pickings', {_count(RETURN_PICKINGS_SQL)}
UNION ALL SELECT 'return_moves', {_count(RETURN_MOVES_SQL)}"""

STAGE_EXTRACTS_SQL = f"""
SELECT table_name, count(*) AS row_count, min(nomor) AS first_nomor, max(nomor) AS last_nomor
FROM ({LOAD_SEQUENCE_SQL}) GROUP BY table_name"""

_CATALOGUE_COUNTS = f"""
SELECT 'product_attribute' AS table_name, CAST(1 AS BIGINT) AS row_count
UNION ALL SELECT 'product_attribute_value', {_count(SIZE_VALUES_SQL)}
UNION ALL SELECT 'product_category', {_count(CATEGORIES_SQL)}
UNION ALL SELECT 'product_template', {_count(PRODUCT_TEMPLATES_SQL)}
UNION ALL SELECT 'product_template_attribute_line', {_count(ATTRIBUTE_LINES_SQL)}
UNION ALL SELECT 'product_product', {_count(PRODUCT_VARIANTS_SQL)}
UNION ALL SELECT 'product_template_attribute_value', {_count(TEMPLATE_SIZE_VALUES_SQL)}
UNION ALL SELECT 'product_attribute_value_product_product_rel', {_count(VARIANT_SIZE_LINKS_SQL)}
UNION ALL SELECT 'product_attribute_value_product_template_attribute_line_rel', {_count(LINE_SIZE_LINKS_SQL)}"""

LOAD_CATALOGUE_SQL = _CATALOGUE_COUNTS

FULL_SYNC_SQL = f"""{_CATALOGUE_COUNTS}
UNION ALL SELECT 'res_partner', {_count(PLACEHOLDER_PARTNERS_SQL)}
UNION ALL SELECT 'stock_picking', {_count(MATCH_PICKINGS_SQL)}
UNION ALL SELECT 'stock_move', {_count(RECEIVED_MOVES_SQL)}
UNION ALL SELECT 'stock_quant', {_count(STOCK_QUANTS_SQL)}"""



SAVED_QUERY_RUN_SQL = """
SELECT h.suplier AS supplier_code, count(DISTINCT h.ponum) AS receipts, count(l.ponum) AS lines, sum(l.qrcv) AS received
FROM (SELECT DISTINCT suplier, ponum FROM rcv1 WHERE NOT deleted) h
LEFT JOIN rcv2 l ON l.ponum = h.ponum AND NOT l.deleted
GROUP BY h.suplier"""



RETURNS_PER_STORE_SQL = """
WITH h AS (SELECT DISTINCT store, rtnum FROM retst1 WHERE NOT deleted AND rtnum IS NOT NULL),
p AS (SELECT rtnum, count(*) AS n, sum(qty) AS q FROM retst2 WHERE NOT deleted GROUP BY rtnum)
SELECT h.store, count(*) AS returns, CAST(coalesce(sum(p.n), 0) AS BIGINT) AS lines, CAST(sum(p.q) AS DECIMAL(28,2)) AS qty
FROM h LEFT JOIN p ON p.rtnum = h.rtnum GROUP BY h.store"""


# Till lines that become order lines, in file order, and whether their item is a variant.
_TILL_LINES = f"""
tj AS (SELECT *, row_number() OVER () AS record FROM till_journal),
tl AS (SELECT record, norcp, cuscode, ddate, flag, code, coalesce({_VALID_ITEM.format(c="code")}, false) AS known
       FROM tj WHERE NOT deleted AND flag IN ('PLU', 'RTN', 'D%1'))
"""

LOAD_SALES_SQL = f"""WITH {_CATALOGUE}, {_VARIANT_IDS}, {_TILL_LINES}
SELECT norcp AS name, first(cuscode ORDER BY record) FILTER (WHERE cuscode IS NOT NULL) AS partner_id,
       first(ddate ORDER BY record) FILTER (WHERE ddate IS NOT NULL) AS dateorder,
       count(*) FILTER (WHERE known AND flag = 'PLU') AS sold, count(*) FILTER (WHERE known AND flag = 'RTN') AS returned,
       count(*) FILTER (WHERE known AND flag = 'D%1') AS discounts, count(*) FILTER (WHERE NOT known) AS rejected
FROM tl WHERE norcp IS NOT NULL GROUP BY norcp"""

BOUGHT_TOGETHER_SQL = f"""WITH {_CATALOGUE}, {_VARIANT_IDS}, {_TILL_LINES},
v AS (SELECT vid AS id, max(rollup_id) AS product FROM nm WHERE vid IS NOT NULL GROUP BY vid),
b AS (SELECT DISTINCT tl.norcp AS basket, v.product FROM tl JOIN v ON tl.known AND v.id = CAST(tl.code AS BIGINT)
      WHERE tl.flag = 'PLU' AND tl.norcp IS NOT NULL),
c AS (SELECT product, count(*) AS n FROM b GROUP BY product)
SELECT x.product AS product_a, y.product AS product_b, count(*) AS receipts, any_value(cx.n) AS receipts_a,
       any_value(cy.n) AS receipts_b,
       CAST(count(*) AS DOUBLE) * (SELECT count(DISTINCT basket) FROM b) / (CAST(any_value(cx.n) AS DOUBLE) * any_value(cy.n)) AS lift
FROM b x JOIN b y ON x.basket = y.basket AND x.product < y.product
JOIN c cx ON cx.product = x.product JOIN c cy ON cy.product = y.product GROUP BY x.product, y.product"""

SIZE_SELL_THROUGH_SQL = f"""WITH {_CATALOGUE}, {_VARIANT_IDS}, {_TILL_LINES}, {_TEMPLATE_WINNERS},
v AS (SELECT vid AS id, max(rollup_id) AS product FROM nm WHERE vid IS NOT NULL GROUP BY vid),
z AS (SELECT CAST(code AS BIGINT) AS id, first(size ORDER BY record) AS size FROM si2
      WHERE {_VALID_ITEM.format(c="code")} GROUP BY 1),
facts AS (
  SELECT CAST(invcode AS BIGINT) AS id, qrcv AS received, 0 AS sold, 0 AS returned, 0 AS on_hand FROM rcv2
    WHERE NOT deleted AND {_VALID_ITEM.format(c="invcode")}
  UNION ALL SELECT CAST(code AS BIGINT), 0, CAST(flag = 'PLU' AS INT), CAST(flag = 'RTN' AS INT), 0 FROM tl WHERE known
  UNION ALL SELECT CAST(code AS BIGINT), 0, 0, 0, qoh FROM inv WHERE NOT deleted AND qoh > 0 AND {_VALID_ITEM.format(c="code")}),
r AS (SELECT v.product, z.size, coalesce(sum(f.received), 0) AS received, coalesce(sum(f.sold), 0) AS sold,
             coalesce(sum(f.returned), 0) AS returned, coalesce(sum(f.on_hand), 0) AS on_hand
      FROM v LEFT JOIN z ON z.id = v.id LEFT JOIN facts f ON f.id = v.id GROUP BY v.product, z.size)
SELECT r.product AS product_id, w.article AS name, r.size, CAST(r.received AS DECIMAL(28,2)) AS received,
       CAST(r.sold AS BIGINT) AS sold, CAST(r.returned AS BIGINT) AS returned, CAST(r.on_hand AS DECIMAL(28,2)) AS on_hand,
       CASE WHEN r.received > 0 THEN CAST(r.sold - r.returned AS DOUBLE) / CAST(r.received AS DOUBLE) END AS sell_through
FROM r LEFT JOIN tw2 w ON w.id = r.product"""

STOCK_AGEING_SQL = f"""WITH {_CATALOGUE}, {_VARIANT_IDS},
stock AS (SELECT CAST(code AS BIGINT) AS id, sum(qoh) AS held FROM inv
          WHERE NOT deleted AND qoh > 0 AND {_VALID_ITEM.format(c="code")} GROUP BY 1),
dated AS (SELECT ponum, min(podate) AS day FROM rcv1 WHERE NOT deleted GROUP BY ponum),
came AS (SELECT CAST(l.invcode AS BIGINT) AS id, d.day, sum(l.qrcv) AS qty FROM rcv2 l JOIN dated d ON d.ponum = l.ponum
         WHERE NOT l.deleted AND l.qrcv > 0 AND d.day IS NOT NULL AND {_VALID_ITEM.format(c="l.invcode")} GROUP BY 1, 2),
spread AS (SELECT s.id, c.day, s.held, c.qty,
                  coalesce((SELECT sum(n.qty) FROM came n WHERE n.id = c.id AND n.day > c.day), 0) AS newer
           FROM stock s JOIN came c ON c.id = s.id),
parts AS (SELECT id, day, least(qty, held - newer) AS quantity FROM spread WHERE held > newer
          UNION ALL SELECT s.id, NULL, s.held - coalesce((SELECT sum(qty) FROM came c WHERE c.id = s.id), 0) FROM stock s)
SELECT id AS product_id, day AS received, CAST(quantity AS DECIMAL(28,2)) AS quantity,
       CAST((SELECT max(podate) FROM rcv1 WHERE NOT deleted) - day AS INT) AS age_days
FROM parts WHERE quantity > 0"""

# Moves of receipts and returns with the picking and template that they belong to.
_MIGRATED_MOVES = """
mv AS (SELECT CAST(trim(ponum) AS BIGINT) AS picking_id, CAST(invcode AS BIGINT) AS item, qty AS received, 0 AS returned
       FROM rj WHERE reason IS NULL
       UNION ALL SELECT id, CAST(invcode AS BIGINT), 0, qty FROM tg),
pk AS (SELECT id, 'in' AS kind, podate AS day, partner_id FROM rp UNION ALL SELECT id, 'out', date, NULL FROM tp)
"""

CATEGORY_MOVEMENTS_SQL = f"""WITH {_CATALOGUE}, {_VARIANT_IDS}, {_RECEIPT_HEADERS}, {_RECEIPT_LINES}, {_RETURN_DOCS}, {_RETURN_ELEMENTS},
{_MIGRATED_MOVES}, {_TEMPLATE_WINNERS},
v AS (SELECT vid AS id, max(rollup_id) AS product FROM nm WHERE vid IS NOT NULL GROUP BY vid),
r AS (SELECT strftime(pk.day, '%Y-%m') AS month, coalesce(w.category_id, 1) AS category_id, pk.kind, pk.id, mv.received, mv.returned
      FROM mv JOIN pk ON pk.id = mv.picking_id JOIN v ON v.id = mv.item JOIN tw2 w ON w.id = v.product)
SELECT r.month, r.category_id, any_value(c.name) AS category, count(DISTINCT r.id) FILTER (WHERE kind = 'in') AS receipts,
       count(DISTINCT r.id) FILTER (WHERE kind = 'out') AS returns, CAST(sum(received) AS DECIMAL(28,2)) AS received,
       CAST(sum(returned) AS DECIMAL(28,2)) AS returned
FROM r LEFT JOIN cats c ON c.id = r.category_id GROUP BY r.month, r.category_id"""

MIGRATE_ALL_SQL = f"""
SELECT 'res_partner' AS table_name, count(*) AS row_count, 0 AS orphans FROM ({IMPORT_SUPPLIERS_SQL})
UNION ALL SELECT 'stock_warehouse', count(*), 0 FROM ({WAREHOUSES_SQL})
UNION ALL SELECT 'stock_location', count(*), 0 FROM ({SEED_LOCATIONS_SQL})
UNION ALL SELECT table_name, row_count, 0 FROM ({LOAD_CATALOGUE_SQL})
UNION ALL SELECT 'stock_picking', count(*), count(*) FILTER (WHERE partner_id NOT IN (SELECT id FROM ({IMPORT_SUPPLIERS_SQL})))
  FROM (SELECT partner_id FROM ({RECEIPT_PICKINGS_SQL}) UNION ALL SELECT partner_id FROM ({RETURN_PICKINGS_SQL}))
UNION ALL SELECT 'stock_move', count(*), 0 FROM (SELECT id FROM ({RECEIPT_MOVES_SQL}) UNION ALL SELECT id FROM ({RETURN_MOVES_SQL}))"""


def oracle_queries() -> dict[str, str]:
    """Job name -> DuckDB SQL of its result."""
    return {
        "class_codes": CLASS_CODES_SQL,
        "categories": CATEGORIES_SQL,
        "category_rejects": CATEGORY_REJECTS_SQL,
        "staged_suppliers": STAGED_SUPPLIERS_SQL,
        "opening_stock": OPENING_STOCK_SQL,
        "sales_lines": SALES_LINES_SQL,
        "purge_web_attachments": PURGED_ATTACHMENTS_SQL,
        "image_scan": IMAGE_FILES_BY_ID_SQL,
        "item_vendor": ITEM_VENDOR_SQL,
        "item_category": ITEM_CATEGORY_SQL,
        "short_deliveries": SHORT_DELIVERIES_SQL,
        "dangling_references": DANGLING_REFERENCES_SQL,
        "import_warehouses": WAREHOUSES_SQL,
        "receipt_pickings": RECEIPT_PICKINGS_SQL,
        "return_pickings": RETURN_PICKINGS_SQL,
        "next_picking_id": NEXT_PICKING_ID_SQL,
        "receipt_calendar_flat": RECEIPT_CALENDAR_FLAT_SQL,
        "daily_partners_flat": DAILY_PARTNERS_FLAT_SQL,
        "return_rejects": RETURN_REJECTS_SQL,
        "load_sequence": LOAD_SEQUENCE_SQL,
        "staged_items": STAGED_ITEMS_SQL,
        "size_values": SIZE_VALUES_SQL,
        "product_templates": PRODUCT_TEMPLATES_SQL,
        "product_variants": PRODUCT_VARIANTS_SQL,
        "template_size_values": TEMPLATE_SIZE_VALUES_SQL,
        "variant_size_links": VARIANT_SIZE_LINKS_SQL,
        "line_size_links": LINE_SIZE_LINKS_SQL,
        "item_sales_summary": ITEM_SALES_SUMMARY_SQL,
        "supplier_receipts": SUPPLIER_RECEIPTS_SQL,
        "receipt_line_rejects": RECEIPT_LINE_REJECTS_SQL,
        "receipt_moves": RECEIPT_MOVES_SQL,
        "return_moves": RETURN_MOVES_SQL,
        "stock_quants": STOCK_QUANTS_SQL,
        "stock_on_hand": STOCK_ON_HAND_SQL,
        "products_per_vendor": PRODUCTS_PER_VENDOR_SQL,
        "products_per_vendor_prefix3": PRODUCTS_PER_VENDOR_PREFIX3_SQL,
        "import_suppliers": IMPORT_SUPPLIERS_SQL,
        "import_vendors": IMPORT_VENDORS_SQL,
        "vendor_partners_ignore": VENDOR_PARTNERS_IGNORE_SQL,
        "placeholder_partners": PLACEHOLDER_PARTNERS_SQL,
        "seed_locations": SEED_LOCATIONS_SQL,
        "match_pickings": MATCH_PICKINGS_SQL,
        "received_moves": RECEIVED_MOVES_SQL,
        "table_freshness": TABLE_FRESHNESS_SQL,
        "product_rollup": PRODUCT_ROLLUP_SQL,
        "receipt_documents": RECEIPT_DOCUMENTS_SQL,
        "return_documents": RETURN_DOCUMENTS_SQL,
        "movement_report": MOVEMENT_REPORT_SQL,
        "received_documents": RECEIVED_DOCUMENTS_SQL,
        "daily_partners": DAILY_PARTNERS_SQL,
        "receipt_calendar": RECEIPT_CALENDAR_SQL,
        "returns_report": RETURNS_REPORT_SQL,
        "movement_report_via_variants": MOVEMENT_REPORT_VIA_VARIANTS_SQL,
        "split_on_pattern": SPLIT_ON_PATTERN_SQL,
        "preview_staged_items": PREVIEW_STAGED_ITEMS_SQL,
        "dbf_scan": DBF_SCAN_SQL,
        "product_templates_enriched": PRODUCT_TEMPLATES_ENRICHED_SQL,
        "attribute_lines": ATTRIBUTE_LINES_SQL,
        "attach_product_images": ATTACH_PRODUCT_IMAGES_SQL,
        "export_movement_json": EXPORT_MOVEMENT_JSON_SQL,
        "export_movement_sheet": EXPORT_MOVEMENT_SHEET_SQL,
        "sales_lines_stream": SALES_LINES_STREAM_SQL,
        "stage_items_stream": STAGE_ITEMS_STREAM_SQL,
        "load_receipts": LOAD_RECEIPTS_SQL,
        "load_returns": LOAD_RETURNS_SQL,
        "reset_stock_documents": RESET_STOCK_DOCUMENTS_SQL,
        "stage_extracts": STAGE_EXTRACTS_SQL,
        "load_catalogue": LOAD_CATALOGUE_SQL,
        "full_sync": FULL_SYNC_SQL,
        "saved_query_run": SAVED_QUERY_RUN_SQL,
        "returns_per_store": RETURNS_PER_STORE_SQL,
        "load_sales": LOAD_SALES_SQL,
        "bought_together": BOUGHT_TOGETHER_SQL,
        "size_sell_through": SIZE_SELL_THROUGH_SQL,
        "stock_ageing": STOCK_AGEING_SQL,
        "category_movements": CATEGORY_MOVEMENTS_SQL,
        "migrate_all": MIGRATE_ALL_SQL,
    }
