"""Reference SQL (DuckDB dialect) stating what the mart's queries return.

Each constant computes one query's result directly from the delivered tables, registered
as views under their own names (``beverage_sales_drop``, ``channel_lookup_drop``,
``brand_members``, ``landing_files``, ``source_registry``). They are plain, single-machine
formulations used to check the Spark jobs on small data; they are not used by the jobs.
"""

# Shared pieces, composed into the statements below.
_DROP_DATE = "make_date(cast(drop_year AS INT), cast(drop_month AS INT), cast(drop_day AS INT))"
_SALE_DATE = (
    "CASE WHEN regexp_full_match(\"DATE\", '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') "
    "THEN CAST(try_strptime(\"DATE\", '%m/%d/%Y') AS DATE) END"
)
_VOLUME = (
    "CASE WHEN regexp_full_match(trim(Volume, ' '), '-?[0-9]+([.][0-9]{1,4})?') "
    "THEN TRY_CAST(trim(Volume, ' ') AS DECIMAL(18,4)) END"
)


def _key(col: str) -> str:
    return f"coalesce(nullif(trim({col}, ' '), ''), '')"


def _nk(col: str) -> str:
    return f"nullif(trim({col}, ' '), '')"


_IN_RANGE = "BETWEEN DATE '2006-01-01' AND DATE '2100-12-31'"

_LATEST_SALES = f"""latest_sales AS (
  SELECT * FROM beverage_sales_drop
  WHERE {_DROP_DATE} = (SELECT max({_DROP_DATE}) FROM beverage_sales_drop))"""

_LATEST_LOOKUP = f"""latest_lookup AS (
  SELECT * FROM channel_lookup_drop
  WHERE {_DROP_DATE} = (SELECT max({_DROP_DATE}) FROM channel_lookup_drop))"""

_DROP_TOTALS = f"""drop_totals AS (
  SELECT drop_date, sale_date, bottler_origin_name, brand_code, package_code, trade_channel_desc,
         channel_group_desc, CAST(sum(v) AS DECIMAL(18,4)) AS volume
  FROM (SELECT {_DROP_DATE} AS drop_date, {_SALE_DATE} AS sale_date,
               {_key('Btlr_Org_LVL_C_Desc')} AS bottler_origin_name, {_key('CE_BRAND_FLVR')} AS brand_code,
               {_key('TSR_PCKG_NM')} AS package_code, {_key('TRADE_CHNL_DESC')} AS trade_channel_desc,
               {_key('CHNL_GROUP')} AS channel_group_desc, {_VOLUME} AS v
        FROM beverage_sales_drop)
  GROUP BY ALL)"""

_STATE = f"""{_DROP_TOTALS},
state AS (
  SELECT sale_date, bottler_origin_name, brand_code, package_code, trade_channel_desc, channel_group_desc,
         volume, drop_date AS last_drop_date
  FROM (SELECT *, row_number() OVER (PARTITION BY sale_date, bottler_origin_name, brand_code, package_code,
                                     trade_channel_desc, channel_group_desc ORDER BY drop_date DESC) AS rn
        FROM drop_totals)
  WHERE rn = 1)"""

# Final brand names per code: the greatest stripped name of the latest drop holding the code.
_BRAND_NAMES = f"""brand_per_drop AS (
  SELECT {_nk('CE_BRAND_FLVR')} AS brand_code, {_DROP_DATE} AS d, max(trim(BRAND_NM, ' ')) AS brand_name
  FROM beverage_sales_drop WHERE {_nk('CE_BRAND_FLVR')} IS NOT NULL GROUP BY 1, 2),
brand_names AS (SELECT brand_code, brand_name FROM (
  SELECT *, row_number() OVER (PARTITION BY brand_code ORDER BY d DESC) AS rn FROM brand_per_drop) WHERE rn = 1)"""

SCAN_LATEST_DROP_SQL = f"WITH {_LATEST_SALES} SELECT * FROM latest_sales"

LIST_DROPS_SQL = f"""
WITH d AS (
  SELECT 'beverage_sales' AS feed, {_DROP_DATE} AS drop_date, src_file FROM beverage_sales_drop
  UNION ALL
  SELECT 'beverage_channel_group', {_DROP_DATE}, src_file FROM channel_lookup_drop),
g AS (SELECT feed, drop_date, count(*) AS rows, count(DISTINCT src_file) AS files,
             min(src_file) AS first_file, max(src_file) AS last_file FROM d GROUP BY 1, 2)
SELECT *, drop_date = max(drop_date) OVER (PARTITION BY feed) AS is_latest FROM g"""

STANDARDIZE_SALES_ROWS_SQL = f"""
SELECT src_file, {_DROP_DATE} AS drop_date, {_SALE_DATE} AS sale_date,
       {_nk('Btlr_Org_LVL_C_Desc')} AS bottler_origin_name, {_nk('CE_BRAND_FLVR')} AS brand_code,
       {_nk('BRAND_NM')} AS brand_name, {_nk('CHNL_GROUP')} AS channel_group_desc,
       {_nk('TRADE_CHNL_DESC')} AS trade_channel_desc, {_nk('PKG_CAT')} AS package_category_code,
       {_nk('Pkg_Cat_Desc')} AS package_desc, {_nk('TSR_PCKG_NM')} AS package_code, {_VOLUME} AS volume
FROM beverage_sales_drop"""

QUARANTINE_SALES_ROWS_SQL = f"""
SELECT * FROM (
  SELECT *, CASE
    WHEN {_SALE_DATE} IS NULL OR NOT ({_SALE_DATE} {_IN_RANGE}) THEN 'bad_date'
    WHEN {_VOLUME} IS NULL THEN 'bad_volume'
    WHEN {_nk('Btlr_Org_LVL_C_Desc')} IS NULL OR {_nk('CE_BRAND_FLVR')} IS NULL OR {_nk('CHNL_GROUP')} IS NULL
         OR {_nk('TRADE_CHNL_DESC')} IS NULL OR {_nk('TSR_PCKG_NM')} IS NULL THEN 'missing_key'
  END AS reason
  FROM beverage_sales_drop)
WHERE reason IS NOT NULL"""


def _first_load(key_src: str, key: str, attrs: list[tuple[str, str]], ident: str, source: str, cte: str) -> str:
    attr_sel = "".join(f", trim({s}, ' ') AS {n}" for s, n in attrs)
    if attrs:
        order = ", ".join(f"{n} DESC NULLS LAST" for _, n in attrs)
        members = (
            f"SELECT * EXCLUDE rn FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {order}) AS rn "
            f"FROM m) WHERE rn = 1"
        )
    else:
        members = f"SELECT DISTINCT {key} FROM m"
    unknown = ", ".join(["-1", "''"] + ["''" for _ in attrs])
    cols = ", ".join([key] + [n for _, n in attrs])
    return f"""
WITH {cte},
m AS (SELECT {_nk(key_src)} AS {key}{attr_sel} FROM {source} WHERE {_nk(key_src)} IS NOT NULL),
mem AS ({members})
SELECT CAST(row_number() OVER (ORDER BY {key}) AS BIGINT) AS {ident}, {cols} FROM mem
UNION ALL SELECT {unknown}"""


LOAD_DIM_BOTTLER_ORIGIN_SQL = _first_load(
    "Btlr_Org_LVL_C_Desc", "bottler_origin_name", [], "bottler_origin_id", "latest_sales", _LATEST_SALES
)
LOAD_DIM_CHANNEL_GROUP_SQL = _first_load(
    "CHNL_GROUP", "channel_group_desc", [], "channel_group_id", "latest_sales", _LATEST_SALES
)
LOAD_DIM_PACKAGE_SQL = _first_load(
    "TSR_PCKG_NM",
    "package_code",
    [("PKG_CAT", "package_category_code"), ("Pkg_Cat_Desc", "package_desc")],
    "package_id",
    "latest_sales",
    _LATEST_SALES,
)
LOAD_DIM_TRADE_CHANNEL_SQL = _first_load(
    "TRADE_CHNL_DESC",
    "trade_channel_desc",
    [("TRADE_GROUP_DESC", "trade_group_desc"), ("TRADE_TYPE_DESC", "trade_type_desc")],
    "trade_channel_id",
    "latest_lookup",
    _LATEST_LOOKUP,
)

_MERGED_BRAND = f"""{_LATEST_SALES},
src AS (SELECT {_nk('CE_BRAND_FLVR')} AS brand_code, max(trim(BRAND_NM, ' ')) AS brand_name
        FROM latest_sales WHERE {_nk('CE_BRAND_FLVR')} IS NOT NULL GROUP BY 1),
hw AS (SELECT greatest(coalesce(max(brand_id), 0), 0) AS m FROM brand_members),
kept AS (SELECT b.brand_id, b.brand_code, CASE WHEN s.brand_code IS NOT NULL THEN s.brand_name ELSE b.brand_name END AS brand_name
         FROM brand_members b LEFT JOIN src s ON b.brand_code = s.brand_code),
fresh AS (SELECT CAST((SELECT m FROM hw) + row_number() OVER (ORDER BY brand_code) AS BIGINT) AS brand_id, brand_code, brand_name
          FROM src WHERE brand_code NOT IN (SELECT brand_code FROM brand_members WHERE brand_code IS NOT NULL)),
merged AS (SELECT * FROM kept UNION ALL SELECT * FROM fresh)"""

LOAD_DIM_BRAND_SQL = f"WITH {_MERGED_BRAND} SELECT * FROM merged"

SURROGATE_KEYS_SQL = f"""
SELECT brand_code, CAST(row_number() OVER (ORDER BY brand_code) AS BIGINT) AS brand_key
FROM (SELECT DISTINCT {_nk('CE_BRAND_FLVR')} AS brand_code FROM beverage_sales_drop WHERE {_nk('CE_BRAND_FLVR')} IS NOT NULL)"""

NEW_MEMBER_CODES_SQL = f"""
WITH {_LATEST_SALES}
SELECT {_nk('CE_BRAND_FLVR')} AS brand_code, count(*) AS rows FROM latest_sales
WHERE {_nk('CE_BRAND_FLVR')} IS NOT NULL
  AND {_nk('CE_BRAND_FLVR')} NOT IN (SELECT brand_code FROM brand_members WHERE brand_code IS NOT NULL)
GROUP BY 1"""

BRAND_HIGH_WATER_MARK_SQL = """
WITH s AS (SELECT greatest(coalesce(max(brand_id), 0), 0) AS m,
                  count(*) FILTER (WHERE brand_id > 0) AS members,
                  count(DISTINCT brand_id) FILTER (WHERE brand_id > 0) AS used FROM brand_members)
SELECT CAST(m AS BIGINT) AS max_brand_id, members, CAST(m - used AS BIGINT) AS gaps FROM s"""

CHANGE_FEED_BRAND_SQL = f"""
WITH {_MERGED_BRAND}
SELECT 'insert' AS change_type, a.brand_id, a.brand_code, a.brand_name FROM merged a
WHERE a.brand_id NOT IN (SELECT brand_id FROM brand_members)
UNION ALL
SELECT 'update_preimage', b.brand_id, b.brand_code, b.brand_name FROM brand_members b JOIN merged a USING (brand_id)
WHERE a.brand_code IS DISTINCT FROM b.brand_code OR a.brand_name IS DISTINCT FROM b.brand_name
UNION ALL
SELECT 'update_postimage', a.brand_id, a.brand_code, a.brand_name FROM brand_members b JOIN merged a USING (brand_id)
WHERE a.brand_code IS DISTINCT FROM b.brand_code OR a.brand_name IS DISTINCT FROM b.brand_name"""

_RESOLVED = f"""{_MERGED_BRAND},
{_LATEST_LOOKUP},
origin AS (SELECT row_number() OVER (ORDER BY k) AS id, k FROM (SELECT DISTINCT {_nk('Btlr_Org_LVL_C_Desc')} AS k FROM latest_sales WHERE k IS NOT NULL)),
cgroup AS (SELECT row_number() OVER (ORDER BY k) AS id, k FROM (SELECT DISTINCT {_nk('CHNL_GROUP')} AS k FROM latest_sales WHERE k IS NOT NULL)),
pkg AS (SELECT row_number() OVER (ORDER BY k) AS id, k FROM (SELECT DISTINCT {_nk('TSR_PCKG_NM')} AS k FROM latest_sales WHERE k IS NOT NULL)),
tch AS (SELECT row_number() OVER (ORDER BY k) AS id, k FROM (SELECT DISTINCT {_nk('TRADE_CHNL_DESC')} AS k FROM latest_lookup WHERE k IS NOT NULL)),
resolved AS (
  SELECT CASE WHEN {_SALE_DATE} {_IN_RANGE} THEN strftime({_SALE_DATE}, '%Y%m%d') END AS calendar_id,
         CASE WHEN {_SALE_DATE} {_IN_RANGE} THEN strftime({_SALE_DATE}, '%Y%m') END AS montly_calendar_id,
         CAST(coalesce((SELECT id FROM origin WHERE k = trim(s.Btlr_Org_LVL_C_Desc, ' ')), -1) AS BIGINT) AS bottler_origin_id,
         CAST(coalesce((SELECT max(brand_id) FROM merged WHERE brand_code = trim(s.CE_BRAND_FLVR, ' ') AND brand_id > 0), -1) AS BIGINT) AS brand_id,
         CAST(coalesce((SELECT id FROM pkg WHERE k = trim(s.TSR_PCKG_NM, ' ')), -1) AS BIGINT) AS package_id,
         CAST(coalesce((SELECT id FROM tch WHERE k = trim(s.TRADE_CHNL_DESC, ' ')), -1) AS BIGINT) AS trade_channel_id,
         CAST(coalesce((SELECT id FROM cgroup WHERE k = trim(s.CHNL_GROUP, ' ')), -1) AS BIGINT) AS channel_group_id,
         {_VOLUME.replace('Volume', 's.Volume')} AS volume
  FROM latest_sales s),
daily AS (SELECT calendar_id, montly_calendar_id, bottler_origin_id, brand_id, package_id, trade_channel_id,
                 channel_group_id, CAST(sum(volume) AS DECIMAL(18,4)) AS volume FROM resolved GROUP BY ALL)"""

RESOLVE_FACT_KEYS_SQL = f"WITH {_RESOLVED} SELECT * FROM resolved"
LOAD_FACT_SALES_SQL = f"WITH {_RESOLVED} SELECT * FROM daily"
BUILD_FACT_MONTHLY_SALES_SQL = f"""WITH {_RESOLVED}
SELECT montly_calendar_id, bottler_origin_id, brand_id, package_id, trade_channel_id, channel_group_id,
       CAST(sum(volume) AS DECIMAL(18,4)) AS volume FROM daily GROUP BY ALL"""

UNKNOWN_MEMBER_SHARE_SQL = f"""WITH {_RESOLVED},
tot AS (SELECT sum(volume) AS t FROM daily),
u AS (
  SELECT 'calendar' AS dimension, calendar_id IS NULL AS hit, volume FROM daily
  UNION ALL SELECT 'bottler_origin', bottler_origin_id = -1, volume FROM daily
  UNION ALL SELECT 'brand', brand_id = -1, volume FROM daily
  UNION ALL SELECT 'package', package_id = -1, volume FROM daily
  UNION ALL SELECT 'trade_channel', trade_channel_id = -1, volume FROM daily
  UNION ALL SELECT 'channel_group', channel_group_id = -1, volume FROM daily)
SELECT dimension, count(*) FILTER (WHERE hit) AS rows,
       CAST(coalesce(sum(volume) FILTER (WHERE hit), 0) AS DECIMAL(28,4)) AS volume,
       CASE WHEN coalesce((SELECT t FROM tot), 0) <> 0
            THEN CAST(coalesce(sum(volume) FILTER (WHERE hit), 0) AS DOUBLE) / CAST((SELECT t FROM tot) AS DOUBLE) END AS share
FROM u GROUP BY 1"""

REPLAY_FACT_SALES_SQL = f"WITH {_STATE} SELECT * FROM state"

REPORT_TOP_TRADE_GROUPS_SQL = f"""
WITH {_STATE},
lk AS (SELECT {_nk('TRADE_CHNL_DESC')} AS ch, {_DROP_DATE} AS d, max(trim(TRADE_GROUP_DESC, ' ')) AS g
       FROM channel_lookup_drop WHERE {_nk('TRADE_CHNL_DESC')} IS NOT NULL GROUP BY 1, 2),
groups AS (SELECT ch, g FROM (SELECT *, row_number() OVER (PARTITION BY ch ORDER BY d DESC) AS rn FROM lk) WHERE rn = 1),
tot AS (SELECT bottler_origin_name, g AS trade_group_desc, sum(volume) AS total
        FROM state JOIN groups ON state.trade_channel_desc = groups.ch
        WHERE bottler_origin_name <> '' GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY bottler_origin_name
                                        ORDER BY total DESC NULLS LAST, trade_group_desc ASC NULLS LAST) AS rn FROM tot)
SELECT bottler_origin_name, trade_group_desc, CAST(round(total, 2) AS DOUBLE) AS volume FROM ranked WHERE rn <= 3"""

REPORT_MONTHLY_BRAND_VOLUME_SQL = f"""
WITH {_STATE}, {_BRAND_NAMES}
SELECT CAST(year(sale_date) AS INT) AS calendar_year, CAST(month(sale_date) AS INT) AS calendar_month_of_year,
       n.brand_name, CAST(round(sum(volume), 2) AS DOUBLE) AS volume
FROM state LEFT JOIN brand_names n USING (brand_code)
WHERE brand_code <> '' AND sale_date {_IN_RANGE}
GROUP BY 1, 2, 3"""

REPORT_LOWEST_BRAND_SQL = f"""
WITH {_STATE}, {_BRAND_NAMES},
tot AS (SELECT bottler_origin_name, brand_code, sum(volume) AS total FROM state
        WHERE bottler_origin_name <> '' AND brand_code <> '' GROUP BY 1, 2),
ranked AS (SELECT t.*, n.brand_name, row_number() OVER (PARTITION BY bottler_origin_name
             ORDER BY total ASC NULLS LAST, n.brand_name ASC NULLS LAST, t.brand_code) AS rn
           FROM tot t LEFT JOIN brand_names n USING (brand_code))
SELECT bottler_origin_name, brand_name, brand_code FROM ranked WHERE rn = 1"""

TOP_N_BRANDS_PER_ORIGIN_SQL = f"""
WITH {_STATE},
tot AS (SELECT bottler_origin_name, brand_code, CAST(sum(volume) AS DECIMAL(28,4)) AS volume FROM state
        WHERE bottler_origin_name <> '' AND brand_code <> '' GROUP BY 1, 2 HAVING sum(volume) IS NOT NULL),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY bottler_origin_name ORDER BY volume DESC, brand_code) AS INT) AS rank FROM tot)
SELECT bottler_origin_name, rank, brand_code, volume FROM ranked WHERE rank <= 5"""

BOTTOM_N_BRANDS_PER_CHANNEL_GROUP_SQL = f"""
WITH {_STATE},
tot AS (SELECT channel_group_desc, brand_code, CAST(sum(volume) AS DECIMAL(28,4)) AS volume FROM state
        WHERE channel_group_desc <> '' AND brand_code <> '' GROUP BY 1, 2),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY channel_group_desc ORDER BY volume ASC NULLS LAST, brand_code) AS INT) AS rank FROM tot)
SELECT channel_group_desc, rank, brand_code, volume FROM ranked WHERE rank <= 3"""

VOLUME_BY_ORIGIN_BRAND_SQL = f"""
WITH {_STATE}
SELECT bottler_origin_name, brand_code, count(*) AS grains, CAST(sum(volume) AS DECIMAL(28,4)) AS volume
FROM state GROUP BY 1, 2"""

_BRAND_MONTHS = """bm AS (SELECT brand_code, strftime(sale_date, '%Y%m') AS montly_calendar_id,
                        CAST(sum(volume) AS DECIMAL(28,4)) AS volume
                 FROM state WHERE brand_code <> '' AND sale_date IS NOT NULL GROUP BY 1, 2)"""

RUNNING_BRAND_VOLUME_SQL = f"""
WITH {_STATE}, {_BRAND_MONTHS}
SELECT *, CAST(sum(volume) OVER (PARTITION BY brand_code ORDER BY montly_calendar_id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,4)) AS running_volume
FROM bm"""

BRAND_MONTH_OVER_MONTH_SQL = f"""
WITH {_STATE}, {_BRAND_MONTHS}
SELECT a.brand_code, a.montly_calendar_id, a.volume, p.volume AS previous_volume,
       CAST(a.volume - p.volume AS DECIMAL(29,4)) AS change
FROM bm a LEFT JOIN bm p ON p.brand_code = a.brand_code
 AND p.montly_calendar_id = strftime(CAST(strptime(a.montly_calendar_id || '01', '%Y%m%d') AS DATE) - INTERVAL 1 MONTH, '%Y%m')"""

QUARTERLY_ORIGIN_VOLUME_SQL = f"""
WITH {_STATE}
SELECT bottler_origin_name, CAST(year(sale_date) AS INT) AS calendar_year, CAST(quarter(sale_date) AS INT) AS calendar_quarter_of_year,
       count(*) AS grains, CAST(sum(volume) AS DECIMAL(28,4)) AS volume
FROM state WHERE bottler_origin_name <> '' AND sale_date {_IN_RANGE} GROUP BY 1, 2, 3"""

WEEKLY_CHANNEL_GROUP_VOLUME_SQL = f"""
WITH {_STATE},
days AS (SELECT CAST(d AS DATE) AS d FROM range(DATE '2006-01-01', DATE '2101-01-01', INTERVAL 1 DAY) t(d)),
cal AS (SELECT d, year(d) AS y, month(d) AS m,
               dense_rank() OVER (PARTITION BY year(d), month(d) ORDER BY weekofyear(d + 1)) AS p FROM days)
SELECT channel_group_desc, CAST(y AS INT) AS calendar_year, CAST(m AS INT) AS calendar_month_of_year,
       CAST(p AS INT) AS calendar_period, min(sale_date) AS first_day, max(sale_date) AS last_day,
       CAST(sum(volume) AS DECIMAL(28,4)) AS volume
FROM state JOIN cal ON state.sale_date = cal.d
WHERE channel_group_desc <> ''
GROUP BY 1, 2, 3, 4"""

LATE_ROWS_BY_DROP_SQL = f"""
SELECT drop_date, count(*) AS rows, count(s) AS dated,
       count(*) FILTER (WHERE drop_date - s > 62) AS late, count(*) FILTER (WHERE s > drop_date) AS future,
       min(s) AS oldest_sale_date
FROM (SELECT {_DROP_DATE} AS drop_date, {_SALE_DATE} AS s FROM beverage_sales_drop) GROUP BY 1"""

DUPLICATE_ROWS_BY_DROP_SQL = f"""
WITH g AS (SELECT {_DROP_DATE} AS drop_date, src_file, count(*) AS n FROM beverage_sales_drop GROUP BY ALL
           -- grouping by every column keeps one row per distinct row
           ),
d AS (SELECT {_DROP_DATE} AS drop_date, count(*) AS rows, count(DISTINCT src_file) AS files FROM beverage_sales_drop GROUP BY 1),
u AS (SELECT drop_date, count(*) AS distinct_rows FROM (SELECT DISTINCT {_DROP_DATE} AS drop_date, * FROM beverage_sales_drop) GROUP BY 1)
SELECT d.drop_date, d.rows, u.distinct_rows, d.rows - u.distinct_rows AS repeated, d.files FROM d JOIN u USING (drop_date)"""

BRAND_RENAME_HISTORY_SQL = f"""
WITH t AS (SELECT {_nk('CE_BRAND_FLVR')} AS brand_code, {_nk('BRAND_NM')} AS brand_name, {_DROP_DATE} AS d
           FROM beverage_sales_drop),
g AS (SELECT brand_code, brand_name, min(d) AS first_drop_date, max(d) AS last_drop_date, count(*) AS rows
      FROM t WHERE brand_code IS NOT NULL AND brand_name IS NOT NULL GROUP BY 1, 2)
SELECT * FROM g WHERE brand_code IN (SELECT brand_code FROM g GROUP BY 1 HAVING count(*) > 1)"""

CHANNEL_REGROUP_HISTORY_SQL = f"""
WITH t AS (SELECT {_nk('TRADE_CHNL_DESC')} AS trade_channel_desc, {_nk('TRADE_GROUP_DESC')} AS trade_group_desc,
                  {_DROP_DATE} AS d FROM channel_lookup_drop),
g AS (SELECT trade_channel_desc, trade_group_desc, min(d) AS first_drop_date, max(d) AS last_drop_date
      FROM t WHERE trade_channel_desc IS NOT NULL AND trade_group_desc IS NOT NULL GROUP BY 1, 2)
SELECT * FROM g WHERE trade_channel_desc IN (SELECT trade_channel_desc FROM g GROUP BY 1 HAVING count(*) > 1)"""

ORPHAN_TRADE_CHANNELS_SQL = f"""
SELECT {_nk('TRADE_CHNL_DESC')} AS trade_channel_desc, count(*) AS rows,
       CAST(sum({_VOLUME}) AS DECIMAL(28,4)) AS volume, min({_DROP_DATE}) AS first_drop_date, max({_DROP_DATE}) AS last_drop_date
FROM beverage_sales_drop
WHERE {_nk('TRADE_CHNL_DESC')} IS NOT NULL
  AND {_nk('TRADE_CHNL_DESC')} NOT IN (SELECT {_nk('TRADE_CHNL_DESC')} FROM channel_lookup_drop WHERE {_nk('TRADE_CHNL_DESC')} IS NOT NULL)
GROUP BY 1"""

_SALES_COLUMNS = ["DATE", "Btlr_Org_LVL_C_Desc", "CE_BRAND_FLVR", "BRAND_NM", "CHNL_GROUP", "TRADE_CHNL_DESC",
                  "PKG_CAT", "Pkg_Cat_Desc", "TSR_PCKG_NM", "Volume"]

FEED_PROFILE_SQL = f"""
WITH {_LATEST_SALES},
p AS ({" UNION ALL ".join(f"SELECT '{c}' AS column_name, \"{c}\" AS value FROM latest_sales" for c in _SALES_COLUMNS)})
SELECT column_name, count(*) AS rows, count(*) FILTER (WHERE value IS NULL) AS nulls,
       count(*) FILTER (WHERE value IS NOT NULL AND trim(value, ' ') = '') AS blanks,
       count(*) FILTER (WHERE starts_with(value, ' ') OR ends_with(value, ' ')) AS padded,
       count(DISTINCT value) AS distinct_values, CAST(max(length(value)) AS INT) AS max_length
FROM p GROUP BY 1"""

SCAN_DATED_DROP_SQL = f"""
SELECT * FROM beverage_sales_drop WHERE {_DROP_DATE} = (SELECT min({_DROP_DATE}) FROM beverage_sales_drop)"""

DIM_MEMBER_CONFLICTS_SQL = f"""
WITH {_LATEST_SALES}, {_LATEST_LOOKUP},
t AS (
  SELECT DISTINCT 'brand' AS dimension, {_nk('CE_BRAND_FLVR')} AS k, trim(BRAND_NM, ' ') AS a0, NULL::VARCHAR AS a1, 1 AS n FROM latest_sales
  UNION ALL SELECT DISTINCT 'package', {_nk('TSR_PCKG_NM')}, trim(PKG_CAT, ' '), trim(Pkg_Cat_Desc, ' '), 2 FROM latest_sales
  UNION ALL SELECT DISTINCT 'trade_channel', {_nk('TRADE_CHNL_DESC')}, trim(TRADE_GROUP_DESC, ' '), trim(TRADE_TYPE_DESC, ' '), 2 FROM latest_lookup),
r AS (SELECT *, count(*) OVER (PARTITION BY dimension, k) AS variants,
             row_number() OVER (PARTITION BY dimension, k ORDER BY a0 DESC NULLS LAST, a1 DESC NULLS LAST) AS rn
      FROM t WHERE k IS NOT NULL)
SELECT dimension, k AS natural_key, variants,
       CASE WHEN n = 1 THEN coalesce(a0, '') ELSE coalesce(a0, '') || ' | ' || coalesce(a1, '') END AS kept
FROM r WHERE variants > 1 AND rn = 1"""

# The whole state after each drop, built anew for every drop date.
MONTHLY_VOLUME_VINTAGES_SQL = f"""
WITH {_DROP_TOTALS},
drops AS (SELECT DISTINCT drop_date AS as_of FROM drop_totals),
states AS (
  SELECT as_of, sale_date, arg_max(struct_pack(v := volume), drop_date).v AS volume
  FROM drops JOIN drop_totals ON drop_date <= as_of
  WHERE sale_date {_IN_RANGE}
  GROUP BY as_of, sale_date, bottler_origin_name, brand_code, package_code, trade_channel_desc, channel_group_desc),
months AS (SELECT as_of, strftime(sale_date, '%Y%m') AS montly_calendar_id, count(*) AS grains,
                  CAST(sum(volume) AS DECIMAL(28,4)) AS volume FROM states GROUP BY 1, 2)
SELECT as_of AS drop_date, montly_calendar_id, grains, volume,
       coalesce(volume, 0) - coalesce(lag(volume) OVER (PARTITION BY montly_calendar_id ORDER BY as_of), 0) AS volume_change
FROM months"""

TRACE_VOLUME_TO_FILES_SQL = f"""
WITH {_STATE},
typed AS (
  SELECT src_file, {_DROP_DATE} AS drop_date, {_SALE_DATE} AS sale_date,
         {_key('Btlr_Org_LVL_C_Desc')} AS bottler_origin_name, {_key('CE_BRAND_FLVR')} AS brand_code,
         {_key('TSR_PCKG_NM')} AS package_code, {_key('TRADE_CHNL_DESC')} AS trade_channel_desc,
         {_key('CHNL_GROUP')} AS channel_group_desc, {_VOLUME} AS v
  FROM beverage_sales_drop),
judged AS (
  SELECT t.*, t.drop_date = s.last_drop_date AS in_force
  FROM typed t JOIN state s ON t.sale_date IS NOT DISTINCT FROM s.sale_date AND t.bottler_origin_name = s.bottler_origin_name
   AND t.brand_code = s.brand_code AND t.package_code = s.package_code AND t.trade_channel_desc = s.trade_channel_desc
   AND t.channel_group_desc = s.channel_group_desc)
SELECT src_file, CASE WHEN sale_date {_IN_RANGE} THEN strftime(sale_date, '%Y%m') END AS montly_calendar_id, count(*) AS rows,
       count(*) FILTER (in_force) AS rows_in_force, sum(v) FILTER (in_force) AS volume_in_force, sum(v) FILTER (NOT in_force) AS volume_replaced
FROM judged GROUP BY 1, 2"""

TRADE_GROUP_VOLUME_AS_SOLD_SQL = f"""
WITH {_STATE},
described AS (
  SELECT {_nk('TRADE_CHNL_DESC')} AS trade_channel_desc, {_DROP_DATE} AS day,
         max(trim(TRADE_GROUP_DESC, ' ')) AS grp
  FROM channel_lookup_drop WHERE {_nk('TRADE_CHNL_DESC')} IS NOT NULL GROUP BY 1, 2),
sold AS (SELECT row_number() OVER () AS id, * FROM state WHERE sale_date {_IN_RANGE} AND bottler_origin_name <> ''),
ranked AS (
  SELECT id, bottler_origin_name, year(sale_date) AS calendar_year, volume, grp,
         row_number() OVER (PARTITION BY id ORDER BY day <= sale_date DESC, CASE WHEN day <= sale_date THEN -epoch(day) ELSE epoch(day) END) AS then_rank,
         row_number() OVER (PARTITION BY id ORDER BY day DESC) AS now_rank
  FROM sold JOIN described USING (trade_channel_desc))
SELECT bottler_origin_name, calendar_year, grp AS trade_group_desc,
       sum(volume) FILTER (then_rank = 1) AS volume_as_sold, sum(volume) FILTER (now_rank = 1) AS volume_today
FROM ranked WHERE then_rank = 1 OR now_rank = 1 GROUP BY 1, 2, 3"""
