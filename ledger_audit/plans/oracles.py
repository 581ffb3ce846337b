"""Reference SQL for the invoice jobs, in DuckDB's dialect.

Each constant states what one job in :mod:`ledger_audit.plans.jobs` returns,
over views named after the ledger tables (``invoices``). They are written
for clarity, not speed, and serve as independent checks of the Spark plans.
Quantiles are spelled out as ``x[k] + (h - k) * (x[k + 1] - x[k])`` over
ranked values so that both engines evaluate the same formula.
"""

from __future__ import annotations

# Shared building blocks: the invoices with NaN amounts read as null, and
# the two thresholds of the rules.
_BASE = """
inv AS (
  SELECT *, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS a FROM {source}
),
amt_vals AS (SELECT a AS x, row_number() OVER (ORDER BY a) - 1 AS r FROM inv WHERE a IS NOT NULL),
amt_p AS (
  SELECT count(*) AS n, CAST(0.9 AS DOUBLE) * (count(*) - 1) AS h,
         floor(CAST(0.9 AS DOUBLE) * (count(*) - 1)) AS k FROM amt_vals
),
amt_thr AS (
  SELECT max(CASE WHEN v.r = p.k THEN v.x END)
         + (any_value(p.h) - any_value(p.k))
         * (max(CASE WHEN v.r = least(p.k + 1, p.n - 1) THEN v.x END) - max(CASE WHEN v.r = p.k THEN v.x END)) AS t
  FROM amt_vals v, amt_p p
),
vstats AS (
  SELECT vendor, count(*) AS n, avg(a) AS mean_amount FROM inv WHERE vendor IS NOT NULL GROUP BY vendor
),
cnt_vals AS (SELECT n AS x, row_number() OVER (ORDER BY n) - 1 AS r FROM vstats),
cnt_p AS (
  SELECT count(*) AS n, CAST(0.9 AS DOUBLE) * (count(*) - 1) AS h,
         floor(CAST(0.9 AS DOUBLE) * (count(*) - 1)) AS k FROM cnt_vals
),
freq_thr AS (
  SELECT max(CASE WHEN v.r = p.k THEN v.x END)
         + (any_value(p.h) - any_value(p.k))
         * (max(CASE WHEN v.r = least(p.k + 1, p.n - 1) THEN v.x END) - max(CASE WHEN v.r = p.k THEN v.x END)) AS t
  FROM cnt_vals v, cnt_p p
),
dup_keys AS (
  SELECT vendor, a, date FROM inv GROUP BY vendor, a, date HAVING count(*) > 1
),
flags AS (
  SELECT i.*,
    EXISTS (SELECT 1 FROM dup_keys d WHERE d.vendor IS NOT DISTINCT FROM i.vendor
            AND d.a IS NOT DISTINCT FROM i.a AND d.date IS NOT DISTINCT FROM i.date) AS is_duplicate,
    coalesce(i.a > (SELECT t FROM amt_thr), false) AS is_anomaly,
    (i.invoice_id IS NULL OR i.vendor IS NULL OR i.a IS NULL OR i.date IS NULL
     OR i.description IS NULL OR i.loaded_at IS NULL) AS is_missing,
    coalesce(s.n > (SELECT t FROM freq_thr), false) AS is_high_frequency,
    coalesce(i.a < 0.2 * s.mean_amount OR i.a > 2.0 * s.mean_amount, false) AS is_amount_deviation
  FROM inv i LEFT JOIN vstats s ON i.vendor = s.vendor
),
findings AS (
  SELECT invoice_id, vendor, amount, date, description, loaded_at, a, 'Duplicate' AS risk_type FROM flags WHERE is_duplicate
  UNION ALL SELECT invoice_id, vendor, amount, date, description, loaded_at, a, 'Anomaly' FROM flags WHERE is_anomaly
  UNION ALL SELECT invoice_id, vendor, amount, date, description, loaded_at, a, 'Missing Data' FROM flags WHERE is_missing
  UNION ALL SELECT invoice_id, vendor, amount, date, description, loaded_at, a, 'High Frequency' FROM flags WHERE is_high_frequency
  UNION ALL SELECT invoice_id, vendor, amount, date, description, loaded_at, a, 'Amount Deviation' FROM flags WHERE is_amount_deviation
)
"""

_COLS = "invoice_id, vendor, amount, date, description, loaded_at"


def _with(body: str, source: str = "invoices", before: str = "") -> str:
    """``body`` after the rule CTEs over ``source``; ``before`` adds CTEs ahead of them."""
    head = (before.strip() + ",\n") if before else ""
    return "WITH " + head + _BASE.strip().format(source=source) + "\n" + body.strip()


DUPLICATE_ROWS = _with(f"SELECT {_COLS}, 'Duplicate' AS risk_type FROM flags WHERE is_duplicate")
ANOMALY_ROWS = _with(f"SELECT {_COLS}, 'Anomaly' AS risk_type FROM flags WHERE is_anomaly")
MISSING_ROWS = _with(f"SELECT {_COLS}, 'Missing Data' AS risk_type FROM flags WHERE is_missing")
FREQUENT_VENDOR_ROWS = _with(f"SELECT {_COLS}, 'High Frequency' AS risk_type FROM flags WHERE is_high_frequency")
DEVIATION_ROWS = _with(f"SELECT {_COLS}, 'Amount Deviation' AS risk_type FROM flags WHERE is_amount_deviation")
AMOUNT_THRESHOLD = _with("SELECT t AS threshold FROM amt_thr")
FREQUENCY_THRESHOLD = _with("SELECT CAST(t AS DOUBLE) AS threshold FROM freq_thr")
VENDOR_COUNTS = _with("SELECT vendor, n FROM vstats ORDER BY n DESC, vendor")
VENDOR_MEANS = _with("SELECT vendor, mean_amount FROM vstats")
RISK_REPORT = _with(
    f"SELECT {_COLS}, risk_type FROM findings "
    "ORDER BY risk_type, vendor NULLS LAST, a NULLS LAST, date NULLS LAST, invoice_id"
)
RISK_FLAGS = _with(
    f"SELECT {_COLS}, is_duplicate, is_anomaly, is_missing, is_high_frequency, is_amount_deviation FROM flags"
)
RISK_MIX = _with(
    "SELECT risk_type, count(*) AS n, 100.0 * count(*) / (SELECT count(*) FROM findings) AS pct "
    "FROM findings GROUP BY risk_type ORDER BY n DESC, risk_type"
)
DAY_VENDOR_COUNTS = _with(
    "SELECT CAST(date AS DATE) AS date, vendor, count(a) AS n FROM inv "
    "WHERE date IS NOT NULL AND vendor IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2"
)
BUSY_VENDORS = _with(
    "SELECT vendor, n, CAST((SELECT t FROM freq_thr) AS DOUBLE) AS threshold FROM vstats "
    "WHERE n > (SELECT t FROM freq_thr) ORDER BY n DESC, vendor"
)
DEVIATION_BOUNDS = _with(
    "SELECT s.vendor, s.mean_amount, 0.2 * s.mean_amount AS low_bound, 2.0 * s.mean_amount AS high_bound, "
    "count(f.a) AS n_amounts, count(*) FILTER (WHERE f.is_amount_deviation) AS n_flagged "
    "FROM vstats s JOIN flags f ON f.vendor = s.vendor GROUP BY s.vendor, s.mean_amount"
)
LABELS_PER_INVOICE = _with(
    "SELECT invoice_id, any_value(vendor) AS vendor, any_value(amount) AS amount, any_value(date) AS date, "
    "any_value(description) AS description, any_value(loaded_at) AS loaded_at, "
    "list_sort(list_distinct(list(risk_type))) AS risk_types, "
    "(SELECT count(*) FROM invoices c WHERE c.invoice_id = f.invoice_id) AS copies "
    "FROM findings f GROUP BY invoice_id"
)
VENDOR_SCORECARD = _with(
    "SELECT vendor, count(*) AS n_rows, count(*) FILTER (WHERE is_duplicate) AS n_duplicate, "
    "count(*) FILTER (WHERE is_anomaly) AS n_anomaly, count(*) FILTER (WHERE is_missing) AS n_missing, "
    "count(*) FILTER (WHERE is_high_frequency) AS n_high_frequency, "
    "count(*) FILTER (WHERE is_amount_deviation) AS n_amount_deviation, "
    "count(*) FILTER (WHERE is_duplicate OR is_anomaly OR is_missing OR is_high_frequency OR is_amount_deviation) "
    "AS n_flagged FROM flags WHERE vendor IS NOT NULL GROUP BY vendor"
)
AUDIT_OVERVIEW = _with(
    "SELECT count(*) AS n_rows, (SELECT t FROM amt_thr) AS amount_threshold, "
    "CAST((SELECT t FROM freq_thr) AS DOUBLE) AS frequency_threshold, "
    "count(*) FILTER (WHERE is_duplicate) AS n_duplicate, count(*) FILTER (WHERE is_anomaly) AS n_anomaly, "
    "count(*) FILTER (WHERE is_missing) AS n_missing, count(*) FILTER (WHERE is_high_frequency) AS n_high_frequency, "
    "count(*) FILTER (WHERE is_amount_deviation) AS n_amount_deviation, "
    "(SELECT count(*) FROM findings) AS n_report_rows, "
    "count(*) FILTER (WHERE is_duplicate OR is_anomaly OR is_missing OR is_high_frequency OR is_amount_deviation) "
    "AS n_flagged_rows FROM flags"
)
DOUBLE_PAYMENT_GROUPS = _with(
    "SELECT vendor, a AS amount, date, count(*) AS n_rows, list_sort(list(DISTINCT invoice_id)) AS invoice_ids, "
    "a * (count(DISTINCT invoice_id) - 1) AS excess_amount FROM inv GROUP BY vendor, a, date HAVING count(*) > 1"
)
MONTHLY_FINDINGS = _with(
    "SELECT CAST(date_trunc('month', CAST(date AS DATE)) AS DATE) AS month, risk_type, count(*) AS n "
    "FROM findings GROUP BY 1, 2 ORDER BY 1 NULLS LAST, 2"
)
FIRST_FIVE = f"SELECT {_COLS} FROM invoices ORDER BY invoice_id LIMIT 5"
VALIDATED_INVOICES = (
    "SELECT invoice_id, vendor, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, "
    "date, description, loaded_at FROM invoices"
)
AMOUNT_BINS = _with(
    """
SELECT b.bin, e.lo + b.bin * e.w AS lower, e.lo + (b.bin + 1) * e.w AS upper,
  (SELECT count(*) FROM inv WHERE a IS NOT NULL
     AND a >= e.lo + b.bin * e.w AND (a < e.lo + (b.bin + 1) * e.w OR (b.bin = 19 AND a <= e.hi2))) AS n
FROM (SELECT CAST(range AS INTEGER) AS bin FROM range(20)) b,
  (SELECT lo, (hi - lo) / 20.0 AS w, hi AS hi2 FROM (
     SELECT CASE WHEN min(a) IS NULL THEN 0.0 WHEN min(a) = max(a) THEN min(a) - 0.5 ELSE min(a) END AS lo,
            CASE WHEN min(a) IS NULL THEN 1.0 WHEN min(a) = max(a) THEN max(a) + 0.5 ELSE max(a) END AS hi
     FROM inv)) e
ORDER BY b.bin
"""
)
TRAILING_MEAN = _with(
    "SELECT invoice_id, CAST(date AS DATE) AS date, amount, "
    "avg(a) OVER (ORDER BY CAST(date AS DATE) NULLS LAST, invoice_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS trend "
    "FROM inv"
)

# The uniform draw u(purpose, id): first 32 bits of md5('42:purpose:id') over 2^32.
def _draw(purpose: str, key: str = "invoice_id") -> str:
    return f"CAST(concat('0x', substr(md5('42:{purpose}:' || {key}), 1, 8)) AS BIGINT) / 4294967296.0"


_BLANKED = f"""
SELECT invoice_id, vendor,
       CASE WHEN {_draw('amount')} < 0.02 THEN NULL ELSE amount END AS amount,
       date,
       CASE WHEN {_draw('description')} < 0.01 THEN NULL ELSE description END AS description,
       loaded_at
FROM invoices
"""
MISSING_INJECTED = _BLANKED.strip()


def _appended(source: str, purpose: str, n: int, amount: str) -> str:
    """Rows of ``source`` plus n copies of the sources with the smallest draw."""
    return f"""
SELECT * FROM {source}
UNION ALL
SELECT (SELECT max(invoice_id) FROM {source}) + s.r, c.vendor, {amount}, c.date, c.description, c.loaded_at
FROM (
  SELECT invoice_id, row_number() OVER (ORDER BY u, invoice_id) AS r FROM (
    SELECT invoice_id, {_draw(purpose)} AS u FROM (SELECT DISTINCT invoice_id FROM {source})
    ORDER BY u, invoice_id LIMIT {n})
) s
JOIN (SELECT DISTINCT ON (invoice_id) * FROM {source}) c ON c.invoice_id = s.invoice_id
"""


_OUTLIER_AMOUNT = f"round(80000 + {_draw('outlier_amount', 's.invoice_id')} * 120000, 2)"
DUPLICATES_INJECTED = _appended("invoices", "duplicate", 150, "c.amount").strip()
OUTLIERS_INJECTED = _appended("invoices", "outlier", 50, _OUTLIER_AMOUNT).strip()

_SEEDED_CTES = f"""
blanked AS ({_BLANKED}),
with_dups AS ({_appended('blanked', 'duplicate', 150, 'c.amount')}),
with_outliers AS ({_appended('with_dups', 'outlier', 50, _OUTLIER_AMOUNT)}),
seeded AS (
  SELECT w.*,
    CASE
      WHEN w.invoice_id > (SELECT max(invoice_id) FROM with_dups) THEN 'outlier'
      WHEN w.invoice_id > (SELECT max(invoice_id) FROM invoices) THEN 'duplicate'
      WHEN ({_draw('amount', 'w.invoice_id')} < 0.02 AND o.amount IS NOT NULL AND NOT isnan(o.amount))
        OR ({_draw('description', 'w.invoice_id')} < 0.01 AND o.description IS NOT NULL) THEN 'missing'
    END AS fault
  FROM with_outliers w
  LEFT JOIN (SELECT DISTINCT ON (invoice_id) * FROM invoices) o ON o.invoice_id = w.invoice_id
)
"""
SEEDED_FAULTS = "WITH " + _SEEDED_CTES.strip() + "\nSELECT * FROM seeded"
SEEDED_REPORT = _with(
    f"SELECT {_COLS}, risk_type FROM findings "
    "ORDER BY risk_type, vendor NULLS LAST, a NULLS LAST, date NULLS LAST, invoice_id",
    source="(SELECT invoice_id, vendor, amount, date, description, loaded_at FROM seeded)",
    before=_SEEDED_CTES,
)
FAULT_RECALL = _with(
    """
SELECT k.fault, count(f.fault) AS planted,
  count(*) FILTER (WHERE (k.fault = 'duplicate' AND f.is_duplicate) OR (k.fault = 'missing' AND f.is_missing)
                   OR (k.fault = 'outlier' AND f.is_anomaly)) AS caught,
  CASE WHEN count(f.fault) > 0 THEN
    count(*) FILTER (WHERE (k.fault = 'duplicate' AND f.is_duplicate) OR (k.fault = 'missing' AND f.is_missing)
                     OR (k.fault = 'outlier' AND f.is_anomaly)) / count(f.fault) END AS recall
FROM (VALUES ('duplicate'), ('missing'), ('outlier')) k(fault)
LEFT JOIN flags f ON f.fault = k.fault
GROUP BY k.fault ORDER BY k.fault
""",
    source="seeded",
    before=_SEEDED_CTES,
)
WRITTEN_REPORT = _with(
    "SELECT invoice_id, nullif(vendor, '') AS vendor, amount, nullif(date, '') AS date, "
    "nullif(description, '') AS description, loaded_at, risk_type FROM findings "
    "ORDER BY risk_type, vendor NULLS LAST, a NULLS LAST, date NULLS LAST, invoice_id"
)
ARRIVAL_DUPLICATES = """
WITH kept AS (
  SELECT DISTINCT ON (invoice_id) invoice_id, vendor, amount,
         CASE WHEN isnan(amount) THEN NULL ELSE amount END AS a, date, loaded_at
  FROM invoices
),
ranked AS (
  SELECT *, row_number() OVER w AS n_seen, first_value(invoice_id) OVER w AS first_invoice_id
  FROM kept WINDOW w AS (PARTITION BY vendor, a, date ORDER BY loaded_at, invoice_id
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT invoice_id, vendor, amount, date, loaded_at, first_invoice_id, n_seen FROM ranked WHERE n_seen >= 2
""".strip()
LATE_AWARE_DENSITY = """
WITH rows AS (
  SELECT CAST(date AS DATE) AS day, vendor, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS a,
         loaded_at >= timezone('UTC', CAST(CAST(date AS DATE) + INTERVAL 31 DAY AS TIMESTAMP)) AS late
  FROM invoices WHERE vendor IS NOT NULL AND date IS NOT NULL
)
SELECT day AS date, vendor, count(a) FILTER (WHERE NOT late) AS n, count(*) FILTER (WHERE late) AS n_late
FROM rows GROUP BY day, vendor ORDER BY 1, 2
""".strip()

SPELLING_VARIANTS = """
WITH spellings AS (
  SELECT lower(trim(vendor)) AS vendor_key, vendor, count(*) AS n FROM invoices
  WHERE vendor IS NOT NULL GROUP BY 1, 2
)
SELECT * FROM spellings
WHERE vendor_key IN (SELECT vendor_key FROM spellings GROUP BY vendor_key HAVING count(*) > 1)
ORDER BY vendor_key, n DESC, vendor
""".strip()
HIDDEN_DOUBLE_PAYMENTS = """
WITH keyed AS (
  SELECT *, lower(trim(vendor)) AS vendor_key, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS a
  FROM invoices WHERE vendor IS NOT NULL
),
hidden AS (
  SELECT vendor_key, a, date FROM keyed GROUP BY vendor_key, a, date
  HAVING count(*) > 1 AND count(DISTINCT vendor) > 1
)
SELECT invoice_id, vendor, amount, date, description, loaded_at, vendor_key FROM keyed k
WHERE EXISTS (SELECT 1 FROM hidden h WHERE h.vendor_key = k.vendor_key
              AND h.a IS NOT DISTINCT FROM k.a AND h.date IS NOT DISTINCT FROM k.date)
""".strip()

# Rules over loaded export records (a view named ``records``): the five
# fields only count for missing data, file_id and line_no break ties. The
# scoped form takes every statistic within one file.
def _records_audit(scope: str) -> str:
    by = "file_id, " if scope else ""
    part = "PARTITION BY file_id " if scope else ""
    join_scope = "AND s.file_id = i.file_id " if scope else ""
    grp = "GROUP BY file_id" if scope else ""
    pgrp = "GROUP BY p.file_id" if scope else ""
    return f"""
WITH inv AS (SELECT *, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS a FROM records),
amt_vals AS (SELECT {by}a AS x, row_number() OVER ({part}ORDER BY a) - 1 AS r FROM inv WHERE a IS NOT NULL),
amt_p AS (SELECT {by}count(*) AS n, CAST(0.9 AS DOUBLE) * (count(*) - 1) AS h,
                 floor(CAST(0.9 AS DOUBLE) * (count(*) - 1)) AS k FROM amt_vals {grp}),
amt_thr AS (
  SELECT {"p.file_id, " if scope else ""}max(CASE WHEN v.r = p.k THEN v.x END)
         + (any_value(p.h) - any_value(p.k))
         * (max(CASE WHEN v.r = least(p.k + 1, p.n - 1) THEN v.x END) - max(CASE WHEN v.r = p.k THEN v.x END)) AS t
  FROM amt_vals v JOIN amt_p p ON {"v.file_id = p.file_id" if scope else "true"} {pgrp}
),
vstats AS (SELECT {by}vendor, count(*) AS n, avg(a) AS mean_amount FROM inv WHERE vendor IS NOT NULL GROUP BY {by}vendor),
cnt_vals AS (SELECT {by}n AS x, row_number() OVER ({part}ORDER BY n) - 1 AS r FROM vstats),
cnt_p AS (SELECT {by}count(*) AS n, CAST(0.9 AS DOUBLE) * (count(*) - 1) AS h,
                 floor(CAST(0.9 AS DOUBLE) * (count(*) - 1)) AS k FROM cnt_vals {grp}),
freq_thr AS (
  SELECT {"p.file_id, " if scope else ""}max(CASE WHEN v.r = p.k THEN v.x END)
         + (any_value(p.h) - any_value(p.k))
         * (max(CASE WHEN v.r = least(p.k + 1, p.n - 1) THEN v.x END) - max(CASE WHEN v.r = p.k THEN v.x END)) AS t
  FROM cnt_vals v JOIN cnt_p p ON {"v.file_id = p.file_id" if scope else "true"} {pgrp}
),
dup_keys AS (SELECT {by}vendor, a, date FROM inv GROUP BY {by}vendor, a, date HAVING count(*) > 1),
flags AS (
  SELECT i.*,
    EXISTS (SELECT 1 FROM dup_keys d WHERE d.vendor IS NOT DISTINCT FROM i.vendor {"AND d.file_id = i.file_id" if scope else ""}
            AND d.a IS NOT DISTINCT FROM i.a AND d.date IS NOT DISTINCT FROM i.date) AS is_duplicate,
    coalesce(i.a > (SELECT t FROM amt_thr m WHERE {"m.file_id = i.file_id" if scope else "true"}), false) AS is_anomaly,
    (i.invoice_id IS NULL OR i.vendor IS NULL OR i.a IS NULL OR i.date IS NULL OR i.description IS NULL) AS is_missing,
    coalesce(s.n > (SELECT t FROM freq_thr q WHERE {"q.file_id = i.file_id" if scope else "true"}), false) AS is_high_frequency,
    coalesce(i.a < 0.2 * s.mean_amount OR i.a > 2.0 * s.mean_amount, false) AS is_amount_deviation
  FROM inv i LEFT JOIN vstats s ON i.vendor = s.vendor {join_scope}
),
findings AS (
  SELECT *, 'Duplicate' AS risk_type FROM flags WHERE is_duplicate
  UNION ALL SELECT *, 'Anomaly' FROM flags WHERE is_anomaly
  UNION ALL SELECT *, 'Missing Data' FROM flags WHERE is_missing
  UNION ALL SELECT *, 'High Frequency' FROM flags WHERE is_high_frequency
  UNION ALL SELECT *, 'Amount Deviation' FROM flags WHERE is_amount_deviation
)
SELECT file_id, line_no, invoice_id, vendor, amount, date, description, risk_type FROM findings
ORDER BY {"file_id, " if scope else ""}risk_type, vendor NULLS LAST, a NULLS LAST, date NULLS LAST,
         {"" if scope else "file_id, "}line_no
""".strip()


EXPORT_RECORDS_AUDIT = _records_audit(scope="")
EXPORT_RECORDS_AUDIT_PER_FILE = _records_audit(scope="file_id")

LATE_LOADS = """
WITH rows AS (
  SELECT vendor, CAST(date_trunc('month', timezone('UTC', loaded_at)) AS DATE) AS load_month,
         loaded_at >= timezone('UTC', CAST(CAST(date AS DATE) + INTERVAL 31 DAY AS TIMESTAMP)) AS late,
         date_diff('day', CAST(date AS DATE), CAST(timezone('UTC', loaded_at) AS DATE)) AS delay
  FROM invoices WHERE vendor IS NOT NULL AND date IS NOT NULL
)
SELECT vendor, load_month, count(*) AS n_rows, count(*) FILTER (WHERE late) AS n_late, max(delay) AS max_delay_days
FROM rows GROUP BY vendor, load_month HAVING count(*) FILTER (WHERE late) > 0
ORDER BY n_late DESC, vendor, load_month
""".strip()

FINDING_CHANGES = f"""
WITH current AS ({_with("SELECT DISTINCT invoice_id, risk_type, vendor, amount, date FROM findings")}),
earlier AS ({_with(
    "SELECT DISTINCT invoice_id, risk_type, vendor, amount, date FROM findings",
    source="(SELECT * FROM invoices WHERE loaded_at < TIMESTAMPTZ '2025-01-01 00:00:00+00')",
)})
SELECT coalesce(c.invoice_id, e.invoice_id) AS invoice_id, coalesce(c.risk_type, e.risk_type) AS risk_type,
  CASE WHEN e.risk_type IS NULL THEN 'new' WHEN c.risk_type IS NULL THEN 'cleared' ELSE 'open' END AS status,
  coalesce(c.vendor, e.vendor) AS vendor, coalesce(c.amount, e.amount) AS amount, coalesce(c.date, e.date) AS date
FROM current c FULL JOIN earlier e ON c.invoice_id = e.invoice_id AND c.risk_type = e.risk_type
""".strip()

# Invoices once each, the complete ones among them, and the first payment of each key.
_ONCE = """
once AS (SELECT DISTINCT * FROM invoices),
complete AS (
  SELECT *, min(invoice_id) OVER (PARTITION BY vendor, amount, date) AS first_id FROM once
  WHERE vendor IS NOT NULL AND date IS NOT NULL AND amount IS NOT NULL AND NOT isnan(amount)
)
""".strip()
CLEAN_INVOICES = f"WITH {_ONCE} SELECT {_COLS} FROM complete WHERE invoice_id = first_id"
MONTHLY_SPEND = f"""
WITH {_ONCE},
spend AS (
  SELECT vendor, CAST(date_trunc('month', CAST(date AS DATE)) AS DATE) AS month, count(*) AS n,
         CAST(sum(CAST(amount AS DECIMAL(18, 2))) AS DOUBLE) AS total
  FROM complete GROUP BY 1, 2
),
months AS (
  SELECT vendor, CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM spend GROUP BY vendor
),
filled AS (
  SELECT m.vendor, m.month, coalesce(s.n, 0) AS n, coalesce(s.total, 0) AS total
  FROM months m LEFT JOIN spend s ON s.vendor = m.vendor AND s.month = m.month
)
SELECT f.vendor, f.month, f.n, f.total, y.total AS year_ago_total
FROM filled f LEFT JOIN filled y ON y.vendor = f.vendor AND y.month = f.month - INTERVAL 12 MONTH
""".strip()
LEADING_DIGITS = """
WITH once AS (SELECT DISTINCT invoice_id, vendor, amount FROM invoices),
digits AS (
  SELECT vendor, CAST(regexp_extract(CAST(abs(amount) AS VARCHAR), '[1-9]') AS INTEGER) AS digit FROM once
  WHERE vendor IS NOT NULL AND amount IS NOT NULL AND NOT isnan(amount) AND NOT isinf(amount) AND amount <> 0
),
counts AS (
  SELECT v.vendor, d.range AS digit, (SELECT count(*) FROM digits x WHERE x.vendor = v.vendor AND x.digit = d.range) AS c
  FROM (SELECT DISTINCT vendor FROM digits) v, range(1, 10) d
),
expected AS (SELECT *, sum(c) OVER (PARTITION BY vendor) * log10(1 + 1.0 / digit) AS e FROM counts)
SELECT vendor, CAST(sum(c) AS BIGINT) AS n, list(c ORDER BY digit) AS digit_counts, sum((c - e) * (c - e) / e) AS chi_square
FROM expected GROUP BY vendor
""".strip()
DAY_VENDOR_MATRIX = _with(
    """
SELECT d.date, list((SELECT count(i.a) FROM inv i WHERE i.vendor = v.vendor AND CAST(i.date AS DATE) = d.date) ORDER BY v.vendor) AS counts
FROM (SELECT DISTINCT CAST(date AS DATE) AS date FROM inv WHERE date IS NOT NULL AND vendor IS NOT NULL) d,
  (SELECT DISTINCT vendor FROM inv WHERE date IS NOT NULL AND vendor IS NOT NULL) v
GROUP BY d.date ORDER BY d.date
"""
)

MONEY_SAMPLE = """
WITH once AS (
  SELECT DISTINCT invoice_id, vendor, amount, date, CAST(CAST(amount AS DECIMAL(18, 2)) * 100 AS HUGEINT) AS cents
  FROM invoices WHERE amount > 0 AND NOT isnan(amount) AND NOT isinf(amount)
),
laid AS (SELECT *, sum(cents) OVER (ORDER BY invoice_id) AS upto, sum(cents) OVER () AS total FROM once)
SELECT invoice_id, vendor, amount, date, count(*) AS hits
FROM laid JOIN range(1, 101) k
  ON (2 * k.range - 1) * total > 200 * (upto - cents) AND (2 * k.range - 1) * total <= 200 * upto
GROUP BY ALL
""".strip()
SPLIT_PURCHASES = _with(
    """
SELECT vendor, date, description, list_sort(list(invoice_id)) AS invoice_ids, round(sum(CAST(a AS DECIMAL(18, 2))), 2)::DOUBLE AS total
FROM (SELECT DISTINCT invoice_id, vendor, date, description, a FROM inv
      WHERE vendor IS NOT NULL AND date IS NOT NULL AND description IS NOT NULL AND a > 0 AND a <= (SELECT t FROM amt_thr))
GROUP BY vendor, date, description HAVING sum(CAST(a AS DECIMAL(18, 2))) > (SELECT t FROM amt_thr)
"""
)
# The ERP's purchases as invoices; nothing but the five purchase columns can be missing.
PURCHASE_FINDINGS = _with(
    """
SELECT invoice_id AS order_id, supplier_id, vendor, amount, date, risk_type FROM (
  SELECT *, unnest([
    CASE WHEN is_duplicate THEN 'Duplicate' END, CASE WHEN is_anomaly THEN 'Anomaly' END,
    CASE WHEN invoice_id IS NULL OR supplier_id IS NULL OR vendor IS NULL OR a IS NULL OR date IS NULL THEN 'Missing Data' END,
    CASE WHEN is_high_frequency THEN 'High Frequency' END, CASE WHEN is_amount_deviation THEN 'Amount Deviation' END
  ]) AS risk_type FROM flags) WHERE risk_type IS NOT NULL
ORDER BY risk_type, vendor NULLS LAST, amount NULLS LAST, date NULLS LAST
""",
    source="purchases",
    before="""
purchases AS (
  SELECT l.l_orderkey AS invoice_id, l.l_suppkey AS supplier_id, any_value(s.s_name) AS vendor,
    CASE WHEN bool_and(l.l_extendedprice IS NOT NULL AND NOT isnan(l.l_extendedprice) AND NOT isinf(l.l_extendedprice))
      THEN CAST(sum(CASE WHEN isfinite(l.l_extendedprice) THEN CAST(l.l_extendedprice AS DECIMAL(18, 2)) END) AS DOUBLE) END AS amount,
    any_value(strftime(o.o_orderdate, '%Y-%m-%d')) AS date, '' AS description, TIMESTAMP '2025-01-01' AS loaded_at
  FROM lineitem l LEFT JOIN orders o ON o.o_orderkey = l.l_orderkey LEFT JOIN supplier s ON s.s_suppkey = l.l_suppkey
  GROUP BY l.l_orderkey, l.l_suppkey
)""",
)

# Query name -> reference SQL.
BY_QUERY = {
    "read_invoices": VALIDATED_INVOICES,
    "preview_invoices": FIRST_FIVE,
    "flag_duplicates": DUPLICATE_ROWS,
    "amount_threshold": AMOUNT_THRESHOLD,
    "flag_anomalies": ANOMALY_ROWS,
    "flag_missing": MISSING_ROWS,
    "vendor_frequency": VENDOR_COUNTS,
    "frequency_threshold": FREQUENCY_THRESHOLD,
    "flag_frequent_vendors": FREQUENT_VENDOR_ROWS,
    "vendor_mean_amount": VENDOR_MEANS,
    "flag_amount_deviation": DEVIATION_ROWS,
    "risk_report": RISK_REPORT,
    "annotate_risk_flags": RISK_FLAGS,
    "amount_histogram": AMOUNT_BINS,
    "amount_trend": TRAILING_MEAN,
    "risk_distribution": RISK_MIX,
    "vendor_date_density": DAY_VENDOR_COUNTS,
    "frequent_vendor_list": BUSY_VENDORS,
    "vendor_deviation_bounds": DEVIATION_BOUNDS,
    "invoice_risk_labels": LABELS_PER_INVOICE,
    "vendor_risk_summary": VENDOR_SCORECARD,
    "audit_summary": AUDIT_OVERVIEW,
    "duplicate_groups": DOUBLE_PAYMENT_GROUPS,
    "monthly_risk_counts": MONTHLY_FINDINGS,
    "inject_missing": MISSING_INJECTED,
    "inject_duplicates": DUPLICATES_INJECTED,
    "inject_outliers": OUTLIERS_INJECTED,
    "seed_faults": SEEDED_FAULTS,
    "audit_seeded_ledger": SEEDED_REPORT,
    "fault_recall": FAULT_RECALL,
    "full_audit": RISK_REPORT,
    "write_risk_report": WRITTEN_REPORT,
    "vendor_name_variants": SPELLING_VARIANTS,
    "variant_duplicate_payments": HIDDEN_DOUBLE_PAYMENTS,
    "late_load_report": LATE_LOADS,
    "audit_changes": FINDING_CHANGES,
    "clean_ledger": CLEAN_INVOICES,
    "vendor_monthly_spend": MONTHLY_SPEND,
    "vendor_digit_test": LEADING_DIGITS,
    "vendor_date_matrix": DAY_VENDOR_MATRIX,
    "audit_sample": MONEY_SAMPLE,
    "split_payments": SPLIT_PURCHASES,
    "erp_purchase_audit": PURCHASE_FINDINGS,
}

# Streams whose final result has the same reference SQL as a batch query.
STREAM_FINAL = {
}
