"""Reference SQL: what some jobs return, stated as DuckDB SELECT statements
over the raw tables (registered as views named after them).

They are plain definitions to check the Spark jobs against, written
without any of the jobs' performance machinery. Each constant is named
after the result it computes.
"""

# A sale-time text that parses: the strict shape, then a real calendar time.
_SALE_TIME = ("CASE WHEN regexp_full_match(invoice_date, "
              "'[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}') "
              "THEN try_strptime(invoice_date, '%m/%d/%Y %H:%M') END")

_SOURCE = "invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country"

# Clean lines: customer named, positive quantity and price, parsed time,
# equal lines once.
_CLEAN_BODY = f"""
SELECT DISTINCT invoice_no, stock_code, description, quantity,
       {_SALE_TIME} AS invoice_date, unit_price, customer_id, country
FROM invoice_lines
WHERE customer_id IS NOT NULL AND quantity > 0 AND unit_price > 0
  AND ({_SALE_TIME}) IS NOT NULL"""

_CLEAN = f"""
clean AS (
  SELECT *, quantity * unit_price AS line_value,
         CAST(quantity * unit_price AS DOUBLE) AS total_price,
         CAST(date_trunc('month', invoice_date) AS DATE) AS invoice_month
  FROM ({_CLEAN_BODY}) c
)"""

_FEATURES = f"""
WITH {_CLEAN},
agg AS (
  SELECT customer_id, CAST(sum(line_value) AS DOUBLE) AS total_spend,
         count(DISTINCT invoice_no) AS frequency,
         CAST(sum(quantity) AS DOUBLE) / count(*) AS avg_quantity
  FROM clean GROUP BY customer_id
)
SELECT customer_id, total_spend, frequency, avg_quantity,
       CAST(total_spend > (SELECT median(total_spend) FROM agg) AS INTEGER) AS high_spender
FROM agg"""

DROP_MISSING_CUSTOMER = "SELECT * FROM invoice_lines WHERE customer_id IS NOT NULL"

KEEP_POSITIVE_LINES = "SELECT * FROM invoice_lines WHERE quantity > 0 AND unit_price > 0"

PARSE_INVOICE_DATE = f"""
SELECT invoice_no, stock_code, description, quantity, {_SALE_TIME} AS invoice_date,
       unit_price, customer_id, country, loaded_at, source_file
FROM invoice_lines WHERE ({_SALE_TIME}) IS NOT NULL"""

ADD_TOTAL_PRICE = "SELECT *, CAST(quantity * unit_price AS DOUBLE) AS total_price FROM invoice_lines"

ADD_INVOICE_MONTH = f"""
SELECT *, CAST(date_trunc('month', {_SALE_TIME}) AS DATE) AS invoice_month FROM invoice_lines"""

DISTINCT_LANDED_LINES = f"""
SELECT {_SOURCE}, min(struct_pack(l := loaded_at, s := source_file)).l AS loaded_at,
       min(struct_pack(l := loaded_at, s := source_file)).s AS source_file
FROM invoice_lines GROUP BY ALL"""

UNPARSEABLE_SALE_TIMES = f"""
SELECT {_SOURCE}, min(struct_pack(l := loaded_at, s := source_file)).l AS loaded_at,
       min(struct_pack(l := loaded_at, s := source_file)).s AS source_file
FROM invoice_lines
WHERE customer_id IS NOT NULL AND quantity > 0 AND unit_price > 0 AND ({_SALE_TIME}) IS NULL
GROUP BY ALL"""

GERMAN_LINES = "SELECT * FROM invoice_lines WHERE country = 'Germany'"

CLEAN_INVOICE_LINES = f"""
WITH {_CLEAN}
SELECT {_SOURCE}, total_price, invoice_month FROM clean"""

COUNTRY_CODES = f"""
WITH {_CLEAN}
SELECT country, CAST(row_number() OVER (ORDER BY country) - 1 AS INTEGER) AS country_code
FROM (SELECT DISTINCT country FROM clean WHERE country IS NOT NULL)"""

NULL_COUNTS = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_count "
    f"FROM invoice_lines"
    for c in ["invoice_no", "stock_code", "description", "quantity", "invoice_date",
              "unit_price", "customer_id", "country", "loaded_at", "source_file"])

LATE_LINES_PER_MONTH = f"""
SELECT CAST(date_trunc('month', t) AS DATE) AS month, count(*) AS n_lines,
       count(*) FILTER (WHERE date_diff('microsecond', t, loaded_at) > 86400000000) AS n_late,
       max(date_diff('microsecond', t, loaded_at)) / 3600000000.0 AS max_delay_hours
FROM (SELECT {_SALE_TIME} AS t, loaded_at FROM invoice_lines) x
WHERE t IS NOT NULL GROUP BY 1"""

DUPLICATES_PER_FILE = f"""
WITH per_file AS (
  SELECT {_SOURCE}, source_file, count(*) AS n FROM invoice_lines GROUP BY ALL
), spread AS (
  SELECT *, count(*) OVER (PARTITION BY {_SOURCE}) AS n_files FROM per_file
)
SELECT source_file, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_distinct,
       count(*) FILTER (WHERE n_files > 1) AS n_elsewhere
FROM spread GROUP BY source_file"""

LOAD_COUNTS = f"""
WITH {_CLEAN}
SELECT (SELECT count(*) FROM clean) AS n_rows, 9 AS n_columns,
       (SELECT count(DISTINCT customer_id) FROM clean) AS n_customers"""

CUSTOMER_SPEND = f"""
WITH {_CLEAN}
SELECT customer_id, CAST(sum(line_value) AS DOUBLE) AS total_spend FROM clean GROUP BY 1"""

CUSTOMER_FREQUENCY = f"""
WITH {_CLEAN}
SELECT customer_id, count(DISTINCT invoice_no) AS frequency FROM clean GROUP BY 1"""

CUSTOMER_AVG_QUANTITY = f"""
WITH {_CLEAN}
SELECT customer_id, CAST(sum(quantity) AS DOUBLE) / count(*) AS avg_quantity FROM clean GROUP BY 1"""

MEDIAN_SPEND = f"""
WITH {_CLEAN},
spend AS (SELECT customer_id, CAST(sum(line_value) AS DOUBLE) AS s FROM clean GROUP BY 1)
SELECT median(s) AS median_spend, count(*) AS n_customers FROM spend"""

HIGH_SPENDER_LABELS = f"""
WITH {_CLEAN},
spend AS (SELECT customer_id, CAST(sum(line_value) AS DOUBLE) AS total_spend FROM clean GROUP BY 1)
SELECT customer_id, total_spend,
       CAST(total_spend > (SELECT median(total_spend) FROM spend) AS INTEGER) AS high_spender
FROM spend"""

CUSTOMER_FEATURES = _FEATURES

CUSTOMER_FEATURES_WITH_REPEATS = _FEATURES.replace("SELECT DISTINCT", "SELECT")

CLASS_COUNTS = f"""
WITH f AS ({_FEATURES})
SELECT high_spender, count(*) AS n FROM f GROUP BY 1"""

FIRST_FIVE_CLEAN_LINES = f"""
WITH {_CLEAN}
SELECT CAST(row_number() OVER (ORDER BY invoice_date NULLS FIRST, invoice_no NULLS FIRST,
         stock_code NULLS FIRST, description NULLS FIRST, quantity NULLS FIRST,
         unit_price NULLS FIRST, customer_id NULLS FIRST, country NULLS FIRST) AS INTEGER) AS position,
       {_SOURCE}, total_price, invoice_month
FROM clean
ORDER BY position LIMIT 5"""

COLUMN_SUMMARY = f"""
WITH {_CLEAN},
v AS (SELECT CAST(quantity AS DOUBLE) AS quantity, CAST(unit_price AS DOUBLE) AS unit_price,
             CAST(customer_id AS DOUBLE) AS customer_id, total_price,
             CAST(epoch(invoice_date) AS DOUBLE) AS invoice_date FROM clean)
""" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std, "
    f"min({c}) AS min, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, "
    f"quantile_cont({c}, 0.75) AS q75, max({c}) AS max FROM v"
    for c in ["quantity", "unit_price", "customer_id", "total_price", "invoice_date"])

TOP_EXPORT_MARKETS = f"""
WITH {_CLEAN}
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, country) AS INTEGER) AS rank,
       country, count(*) AS line_count
FROM clean WHERE country IS NOT NULL AND country <> 'United Kingdom'
GROUP BY country ORDER BY rank LIMIT 10"""

TOP_PRODUCTS_BY_QUANTITY = f"""
WITH {_CLEAN}
SELECT CAST(row_number() OVER (ORDER BY sum(quantity) DESC, description) AS INTEGER) AS rank,
       description, CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM clean WHERE description IS NOT NULL
GROUP BY description ORDER BY rank LIMIT 10"""

MONTHLY_SALES = f"""
WITH {_CLEAN}
SELECT invoice_month AS month, CAST(sum(line_value) AS DOUBLE) AS sales, count(*) AS line_count
FROM clean GROUP BY 1"""

MONTHLY_SALES_BY_COUNTRY = f"""
WITH {_CLEAN}
SELECT invoice_month AS month, country, CAST(sum(line_value) AS DOUBLE) AS sales,
       count(*) AS line_count, count(DISTINCT customer_id) AS n_customers
FROM clean GROUP BY 1, 2"""

ROLLING_MONTHLY_SALES = f"""
WITH {_CLEAN},
m AS (SELECT invoice_month AS month, CAST(sum(line_value) AS DOUBLE) AS sales FROM clean GROUP BY 1)
SELECT month, sales,
       CASE WHEN count(*) OVER w = 3 THEN avg(sales) OVER w END AS rolling_3
FROM m WINDOW w AS (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)"""

LINES_BELOW_99TH_PERCENTILE = f"""
WITH {_CLEAN}
SELECT {_SOURCE}, total_price, invoice_month FROM clean
WHERE total_price < (SELECT quantile_cont(total_price, 0.99) FROM clean)"""

_TRIMMED = f"""
WITH {_CLEAN},
t AS (SELECT total_price AS v FROM clean
      WHERE total_price < (SELECT quantile_cont(total_price, 0.99) FROM clean)),
r AS (SELECT count(*) AS n,
             CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
             CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi,
             stddev_samp(v) AS s FROM t)"""

LINE_VALUE_HISTOGRAM = _TRIMMED + """,
b AS (SELECT range + 1 AS bin FROM range(50)),
e AS (SELECT bin, lo + (bin - 1) * (hi - lo) / 50 AS lower, lo + bin * (hi - lo) / 50 AS upper
      FROM b, r WHERE r.n > 0)
SELECT CAST(e.bin AS INTEGER) AS bin, e.lower, e.upper,
       (SELECT count(*) FROM t WHERE t.v >= e.lower AND (t.v < e.upper OR (e.bin = 50 AND t.v <= e.upper)))
         AS line_count
FROM e"""

LINE_VALUE_DENSITY = _TRIMMED + """,
g AS (SELECT range + 1 AS point, lo + range * (hi - lo) / 199 AS x FROM range(200), r
      WHERE r.n >= 2 AND r.s > 0),
h AS (SELECT s * pow(n, -0.2) AS h, n, (hi - lo) / 50 AS w FROM r)
SELECT CAST(point AS INTEGER) AS point, x,
       sum(exp(-0.5 * pow((x - v) / h, 2))) / (n * h * sqrt(2 * pi())) AS density,
       sum(exp(-0.5 * pow((x - v) / h, 2))) / (n * h * sqrt(2 * pi())) * n * w AS scaled
FROM g, t, h GROUP BY point, x, n, h, w"""

_GERMAN_TOP = f"""
WITH {_CLEAN},
top AS (SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, description) AS INTEGER) AS rank,
               description, count(*) AS line_count
        FROM clean WHERE country = 'Germany' AND description IS NOT NULL
        GROUP BY description ORDER BY rank LIMIT 50),
kept AS (SELECT * FROM clean WHERE country = 'Germany'
         AND description IN (SELECT description FROM top))"""

GERMAN_TOP_ITEMS = _GERMAN_TOP + " SELECT * FROM top"

GERMAN_TOP_ITEM_LINES = _GERMAN_TOP + f" SELECT {_SOURCE}, total_price, invoice_month FROM kept"

GERMAN_BASKET_MATRIX = _GERMAN_TOP + """,
sums AS (SELECT invoice_no, description, sum(quantity) AS q FROM kept GROUP BY 1, 2)
SELECT i.invoice_no, t.description, CAST(coalesce(s.q, 0) AS BIGINT) AS quantity
FROM (SELECT DISTINCT invoice_no FROM kept) i CROSS JOIN top t
LEFT JOIN sums s ON s.invoice_no = i.invoice_no AND s.description = t.description"""

GERMAN_BASKETS = _GERMAN_TOP + """
SELECT invoice_no, list_sort(list(description)) AS items
FROM (SELECT invoice_no, description FROM kept GROUP BY 1, 2 HAVING sum(quantity) > 0)
GROUP BY invoice_no"""

SCALED_FEATURES = f"""
WITH f AS ({_FEATURES}),
s AS (SELECT avg(total_spend) AS m1, coalesce(nullif(stddev_pop(total_spend), 0), 1) AS s1,
             avg(frequency) AS m2, coalesce(nullif(stddev_pop(frequency), 0), 1) AS s2,
             avg(avg_quantity) AS m3, coalesce(nullif(stddev_pop(avg_quantity), 0), 1) AS s3 FROM f)
SELECT customer_id, (total_spend - m1) / s1 AS total_spend_z, (frequency - m2) / s2 AS frequency_z,
       (avg_quantity - m3) / s3 AS avg_quantity_z
FROM f, s"""

NAIVE_BAYES_PARAMETERS = f"""
WITH f AS ({_FEATURES}),
s AS (SELECT avg(total_spend) AS m1, coalesce(nullif(stddev_pop(total_spend), 0), 1) AS s1,
             avg(frequency) AS m2, coalesce(nullif(stddev_pop(frequency), 0), 1) AS s2,
             avg(avg_quantity) AS m3, coalesce(nullif(stddev_pop(avg_quantity), 0), 1) AS s3 FROM f),
z AS (SELECT high_spender, (total_spend - m1) / s1 AS total_spend_z, (frequency - m2) / s2 AS frequency_z,
             (avg_quantity - m3) / s3 AS avg_quantity_z FROM f, s),
long AS (SELECT high_spender, 'total_spend_z' AS feature, total_spend_z AS x FROM z
         UNION ALL SELECT high_spender, 'frequency_z', frequency_z FROM z
         UNION ALL SELECT high_spender, 'avg_quantity_z', avg_quantity_z FROM z),
eps AS (SELECT 1e-9 * max(v) AS e FROM (SELECT feature, var_pop(x) AS v FROM long GROUP BY feature))
SELECT high_spender, feature, count(*) / (SELECT count(*) FROM z) AS prior, avg(x) AS mean,
       var_pop(x) + (SELECT e FROM eps) AS variance
FROM long GROUP BY high_spender, feature"""

# Feed records: a field is unquoted text without quotes or commas, or quoted
# text with doubled inner quotes; eight fields in export order.
_FIELD = '"(?:[^"]|"")*"|[^",]*'
_FEED = f"""
feed_fields AS (
  SELECT *, CASE WHEN regexp_full_match(msg_value, '(?:{_FIELD})(?:,(?:{_FIELD}))*')
                 THEN list_transform(regexp_extract_all(',' || msg_value, ',({_FIELD})', 1),
                        lambda f: nullif(CASE WHEN starts_with(f, '"')
                                         THEN replace(f[2:length(f) - 1], '""', '"') ELSE f END, ''))
            END AS fields
  FROM line_feed
),
feed_kind AS (
  SELECT *, CASE WHEN msg_value IS NULL THEN 'null'
                 WHEN fields IS NOT NULL AND len(fields) = 8 THEN 'good' ELSE 'broken' END AS kind
  FROM feed_fields
),
feed_typed AS (
  SELECT fields[1] AS invoice_no, fields[2] AS stock_code, fields[3] AS description,
         CASE WHEN regexp_full_match(fields[4], '-?[0-9]+') THEN TRY_CAST(fields[4] AS BIGINT) END AS quantity,
         fields[5] AS invoice_date,
         CASE WHEN regexp_full_match(fields[6], '-?[0-9]+(\\.[0-9]+)?')
              THEN TRY_CAST(fields[6] AS DECIMAL(10,2)) END AS unit_price,
         CASE WHEN regexp_full_match(fields[7], '-?[0-9]+')
              THEN TRY_CAST(fields[7] AS BIGINT) END AS customer_id,
         fields[8] AS country, msg_offset, msg_time, msg_key, msg_value
  FROM feed_kind WHERE kind = 'good'
),
feed_lines AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY msg_key, msg_value ORDER BY msg_offset) AS rn
    FROM feed_typed) WHERE rn = 1
),
feed_clean AS (
  SELECT DISTINCT invoice_no, stock_code, description, quantity, invoice_date, unit_price,
         customer_id, country
  FROM feed_lines
  WHERE customer_id IS NOT NULL AND quantity > 0 AND unit_price > 0 AND ({_SALE_TIME}) IS NOT NULL
)"""

FEED_LINES = f"""
WITH {_FEED}
SELECT {_SOURCE}, msg_offset, msg_time FROM feed_lines"""

FEED_PARTITION_REPORT = f"""
WITH {_FEED},
firsts AS (SELECT msg_key, msg_value, min(msg_offset) AS first FROM feed_kind WHERE kind = 'good' GROUP BY 1, 2)
SELECT feed_partition, count(*) AS n_messages,
       count(*) FILTER (WHERE kind = 'null') AS n_null,
       count(*) FILTER (WHERE kind = 'broken') AS n_broken,
       count(*) FILTER (WHERE kind = 'good' AND msg_offset > (
         SELECT f.first FROM firsts f WHERE f.msg_key IS NOT DISTINCT FROM k.msg_key
           AND f.msg_value = k.msg_value)) AS n_retried
FROM feed_kind k GROUP BY feed_partition"""

FEED_MONTHLY_SALES = f"""
WITH {_FEED}
SELECT CAST(date_trunc('month', {_SALE_TIME}) AS DATE) AS month,
       CAST(sum(quantity * unit_price) AS DOUBLE) AS sales, count(*) AS line_count
FROM feed_clean GROUP BY 1"""

FEED_CUSTOMER_TOTALS = f"""
WITH {_FEED}
SELECT customer_id, CAST(sum(quantity * unit_price) AS DOUBLE) AS total_spend,
       count(DISTINCT invoice_no) AS frequency, CAST(sum(quantity) AS DOUBLE) / count(*) AS avg_quantity
FROM feed_clean GROUP BY 1"""

FEED_TOP_PRODUCTS = f"""
WITH {_FEED}
SELECT CAST(row_number() OVER (ORDER BY sum(quantity) DESC, description) AS INTEGER) AS rank,
       description, CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM feed_clean WHERE description IS NOT NULL
GROUP BY description ORDER BY rank LIMIT 10"""

# Clean lines with their stock item: by code where one product has it, else by
# code and a description equal but for case and spaces.
_TIED = f"""
{_CLEAN}, listed AS (
  SELECT item_id, stock_code, description,
         lower(trim(regexp_replace(description, ' +', ' ', 'g'))) AS name FROM stock_items
), item AS (
  SELECT stock_code, name, min(item_id) AS item_id, arg_min(description, item_id) AS item_description
  FROM listed GROUP BY ALL
), tied AS (
  SELECT c.*, i.item_id, i.item_description FROM clean c JOIN item i
    ON c.stock_code = i.stock_code
   AND ((SELECT count(*) FROM item o WHERE o.stock_code = i.stock_code) = 1
        OR i.name = lower(trim(regexp_replace(c.description, ' +', ' ', 'g'))))
)"""

STOCK_ITEM_SALES = f"""
WITH {_TIED}
SELECT item_id, stock_code, item_description AS description, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(sum(line_value) AS DOUBLE) AS sales, count(*) AS line_count
FROM tied GROUP BY ALL"""

ITEM_DEMAND_FORECAST = f"""
WITH {_TIED},
aged AS (
  SELECT *, date_diff('month', invoice_month, (SELECT max(invoice_month) FROM tied)) AS age,
         (SELECT max(invoice_month) FROM tied) AS last FROM tied
), growth AS (
  SELECT coalesce(CAST(sum(quantity) FILTER (WHERE age < 12) AS DOUBLE)
                  / sum(quantity) FILTER (WHERE age BETWEEN 12 AND 23), 1) AS g FROM aged
)
SELECT item_id, item_description AS description, CAST(last + to_months(k) AS DATE) AS month,
       CAST(coalesce(sum(quantity) FILTER (WHERE age = 12 - k), 0) AS BIGINT) AS last_year_quantity,
       coalesce(sum(quantity) FILTER (WHERE age = 12 - k), 0) * any_value(g) AS forecast_quantity
FROM aged, growth, (SELECT CAST(unnest([1, 2, 3]) AS INTEGER) AS k)
WHERE age < 12 GROUP BY item_id, item_description, last, k"""

CLEAN_LINES_OF_DATED_FILES = CLEAN_INVOICE_LINES.replace("FROM invoice_lines", f"""FROM (
  SELECT * FROM invoice_lines WHERE source_file NOT IN (
    SELECT source_file FROM invoice_lines
    WHERE customer_id IS NOT NULL AND quantity > 0 AND unit_price > 0 AND ({_SALE_TIME}) IS NULL)) f""")

COHORT_RETENTION = f"""
WITH {_CLEAN},
born AS (SELECT customer_id, min(invoice_month) AS cohort FROM clean GROUP BY 1),
size AS (SELECT cohort, count(*) AS cohort_size FROM born GROUP BY 1)
SELECT cohort, CAST(date_diff('month', cohort, invoice_month) AS INTEGER) AS months_since, cohort_size,
       count(DISTINCT customer_id) AS n_active, count(DISTINCT customer_id) / cohort_size AS retention,
       CAST(sum(line_value) AS DOUBLE) AS sales
FROM clean JOIN born USING (customer_id) JOIN size USING (cohort) GROUP BY cohort, cohort_size, invoice_month"""

_BEHAVIOUR = """
  SELECT customer_id, ln(CAST(sum(line_value) AS DOUBLE)) AS spend, ln(count(DISTINCT invoice_no)) AS freq,
         ln(CAST(sum(quantity) AS DOUBLE) / count(*)) AS qty
  FROM aged WHERE age BETWEEN {} AND {} GROUP BY customer_id"""

HIGH_SPENDER_PROBABILITIES = f"""
WITH {_CLEAN},
aged AS (
  SELECT *, date_diff('month', invoice_month, (SELECT max(invoice_month) FROM clean)) AS age FROM clean
), past AS ({_BEHAVIOUR.format(3, 14)}), recent AS ({_BEHAVIOUR.format(0, 11)}),
outcome AS (
  SELECT p.*, coalesce(CAST(sum(line_value) AS DOUBLE), 0) AS later
  FROM past p LEFT JOIN (SELECT customer_id, line_value FROM aged WHERE age < 3) a USING (customer_id) GROUP BY ALL
), labelled AS (
  SELECT *, CAST(later > (SELECT median(later) FROM outcome) AS INTEGER) AS label FROM outcome
), long AS (
  SELECT customer_id, label, x.f AS f, x.v AS v FROM (
    SELECT customer_id, label, unnest([{{'f': 1, 'v': spend}}, {{'f': 2, 'v': freq}}, {{'f': 3, 'v': qty}}]) AS x FROM labelled)
), scale AS (
  SELECT f, avg(v) AS m, CASE WHEN stddev_pop(v) > 0 THEN stddev_pop(v) ELSE 1 END AS s FROM long GROUP BY f
), z AS (SELECT label, f, (v - m) / s AS z FROM long JOIN scale USING (f)
), noise AS (SELECT 1e-9 * max(v) AS e FROM (SELECT var_pop(z) AS v FROM z GROUP BY f)
), model AS (
  SELECT label, f, avg(z) AS m, var_pop(z) + any_value(e) AS v, count(*) / (SELECT count(*) FROM labelled) AS prior
  FROM z, noise GROUP BY label, f
), scored AS (
  SELECT customer_id, label, ln(any_value(prior)) + sum(-0.5 * ln(2 * pi() * model.v) - (( r.x.v - scale.m) / scale.s - model.m) ** 2
                                                        / (2 * model.v)) AS score
  FROM (SELECT customer_id, unnest([{{'f': 1, 'v': spend}}, {{'f': 2, 'v': freq}}, {{'f': 3, 'v': qty}}]) AS x FROM recent) r
  JOIN scale ON scale.f = r.x.f JOIN model ON model.f = r.x.f GROUP BY customer_id, label
), p AS (
  SELECT customer_id, 1 / (1 + exp(least(700, sum(CASE label WHEN 0 THEN score ELSE -score END)))) AS probability FROM scored GROUP BY 1
)
SELECT customer_id, probability, CAST(probability > 0.5 AS INTEGER) AS predicted FROM p"""

SALES_BY_WEEKDAY = f"""
WITH {_CLEAN}, label AS ({_FEATURES}),
days AS (
  SELECT high_spender, CAST(isodow(invoice_date) AS INTEGER) AS weekday, count(DISTINCT invoice_no) AS n_invoices,
         CAST(sum(line_value) AS DOUBLE) AS sales
  FROM clean JOIN label USING (customer_id) GROUP BY 1, 2
)
SELECT *, n_invoices / sum(n_invoices) OVER (PARTITION BY high_spender) AS invoice_share FROM days"""

ORDER_VALUES_BY_COUNTRY = f"""
WITH {_CLEAN}, place AS (
  SELECT invoice_no, country FROM clean WHERE country IS NOT NULL GROUP BY invoice_no, country
  QUALIFY row_number() OVER (PARTITION BY invoice_no ORDER BY count(*) DESC, country) = 1
), one AS (
  SELECT invoice_no, p.country, CAST(sum(line_value) AS DOUBLE) AS value, list(DISTINCT customer_id) AS buyers
  FROM clean LEFT JOIN place p USING (invoice_no) GROUP BY ALL
)
SELECT country, len(list_distinct(flatten(list(buyers)))) AS n_customers, count(*) AS n_orders,
       count(*) / len(list_distinct(flatten(list(buyers)))) AS orders_per_customer, avg(value) AS mean_value,
       quantile_cont(value, 0.25) AS q25, median(value) AS median_value, quantile_cont(value, 0.75) AS q75
FROM one GROUP BY country"""

ITEMS_BOUGHT_LATER = f"""
WITH {_TIED},
bought AS (SELECT DISTINCT customer_id, item_id, item_description AS d, CAST(invoice_date AS DATE) AS day FROM tied),
first AS (SELECT customer_id, item_id, d, min(day) AS day FROM bought GROUP BY ALL),
buyers AS (SELECT item_id, count(*) AS n FROM first GROUP BY 1),
follows AS (
  SELECT f.customer_id, f.item_id, f.d, b.item_id AS next_item_id, b.d AS next_d, min(b.day) - f.day AS days
  FROM first f JOIN bought b ON b.customer_id = f.customer_id AND b.day > f.day
  GROUP BY f.customer_id, f.item_id, f.d, b.item_id, b.d, f.day
), total AS (SELECT count(DISTINCT customer_id) AS n FROM tied)
SELECT item_id, d AS description, next_item_id, next_d AS next_description, count(*) AS n_customers,
       count(*) / (SELECT n FROM total) AS support, count(*) / any_value(buyers.n) AS confidence, median(days) AS median_days
FROM follows JOIN buyers USING (item_id) GROUP BY item_id, d, next_item_id, next_d
HAVING count(*) * 20 >= (SELECT n FROM total)"""

# Job name -> the statement of what it returns.
BY_JOB = {
    "drop_missing_customer": DROP_MISSING_CUSTOMER,
    "keep_positive_lines": KEEP_POSITIVE_LINES,
    "parse_invoice_date": PARSE_INVOICE_DATE,
    "add_total_price": ADD_TOTAL_PRICE,
    "add_invoice_month": ADD_INVOICE_MONTH,
    "drop_duplicate_lines": DISTINCT_LANDED_LINES,
    "validate_invoice_dates": UNPARSEABLE_SALE_TIMES,
    "filter_country": GERMAN_LINES,
    "clean_invoice_lines": CLEAN_INVOICE_LINES,
    "encode_country": COUNTRY_CODES,
    "null_counts": NULL_COUNTS,
    "late_line_report": LATE_LINES_PER_MONTH,
    "duplicate_line_report": DUPLICATES_PER_FILE,
    "dashboard_load": LOAD_COUNTS,
    "customer_spend": CUSTOMER_SPEND,
    "customer_frequency": CUSTOMER_FREQUENCY,
    "customer_avg_quantity": CUSTOMER_AVG_QUANTITY,
    "median_spend": MEDIAN_SPEND,
    "label_high_spender": HIGH_SPENDER_LABELS,
    "customer_features": CUSTOMER_FEATURES,
    "customer_features_no_dedupe": CUSTOMER_FEATURES_WITH_REPEATS,
    "class_counts": CLASS_COUNTS,
    "preview_lines": FIRST_FIVE_CLEAN_LINES,
    "describe_columns": COLUMN_SUMMARY,
    "top_countries": TOP_EXPORT_MARKETS,
    "top_products": TOP_PRODUCTS_BY_QUANTITY,
    "monthly_sales": MONTHLY_SALES,
    "monthly_sales_by_country": MONTHLY_SALES_BY_COUNTRY,
    "rolling_sales": ROLLING_MONTHLY_SALES,
    "trim_upper_tail": LINES_BELOW_99TH_PERCENTILE,
    "value_histogram": LINE_VALUE_HISTOGRAM,
    "value_density": LINE_VALUE_DENSITY,
    "top_basket_items": GERMAN_TOP_ITEMS,
    "keep_top_items": GERMAN_TOP_ITEM_LINES,
    "basket_matrix": GERMAN_BASKET_MATRIX,
    "invoice_baskets": GERMAN_BASKETS,
    "scale_features": SCALED_FEATURES,
    "naive_bayes_model": NAIVE_BAYES_PARAMETERS,
    "ingest_line_feed": FEED_LINES,
    "feed_quarantine_report": FEED_PARTITION_REPORT,
    "stream_monthly_sales": FEED_MONTHLY_SALES,
    "stream_customer_totals": FEED_CUSTOMER_TOTALS,
    "stream_top_products": FEED_TOP_PRODUCTS,
    "high_spender_weekdays": SALES_BY_WEEKDAY,
    "order_values_by_country": ORDER_VALUES_BY_COUNTRY,
    "next_purchases": ITEMS_BOUGHT_LATER,
    "stock_item_sales": STOCK_ITEM_SALES,
    "demand_forecast": ITEM_DEMAND_FORECAST,
    "strict_load": CLEAN_LINES_OF_DATED_FILES,
    "cohort_retention": COHORT_RETENTION,
    "high_spender_forecast": HIGH_SPENDER_PROBABILITIES,
}
