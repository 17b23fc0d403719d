"""Reference SQL for the house feature jobs, over the ``houses`` view.

Model fits, chi-square p-values and sketches have no SQL statement here; their
tests check laws (normal equations, closed forms, error bounds) instead.
"""

from featureflow.plans.houses import CATEGORICAL_FIELDS, LABEL, NUMERIC_FIELDS
from featureflow.plans.sql_common import lenient_int_sql

_ALL_TEXT = [*NUMERIC_FIELDS, *CATEGORICAL_FIELDS, LABEL]
_TYPED_NUMERIC = ", ".join(f"{lenient_int_sql(f)} AS {f}" for f in (*NUMERIC_FIELDS, LABEL))
_TYPED = f"SELECT id, {_TYPED_NUMERIC}, {', '.join(CATEGORICAL_FIELDS)} FROM houses"
_COMPLETE_27 = " AND ".join(f"{f} IS NOT NULL" for f in NUMERIC_FIELDS)

_CELLS = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value FROM houses" for c in _ALL_TEXT
)
_NUMERIC_LIKE = ", ".join(f"'{c}'" for c in (*NUMERIC_FIELDS, LABEL))

HOUSE_COLUMN_QUALITY_SQL = f"""
SELECT column_name,
       count(*) AS n_rows,
       count(*) FILTER (WHERE value IS NULL) AS n_null,
       count(*) FILTER (WHERE trim(value) = 'NA') AS n_na,
       CASE WHEN column_name IN ({_NUMERIC_LIKE}) THEN
         count(*) FILTER (WHERE value IS NOT NULL AND trim(value) <> 'NA' AND {lenient_int_sql("value")} IS NULL)
       END AS n_unreadable,
       count(DISTINCT value) AS n_distinct
FROM ({_CELLS})
GROUP BY column_name
"""

TRAIN_TEST_SPLIT_SQL = """
SELECT id, CASE WHEN ('0x' || substr(md5('42:' || id), 1, 8))::UBIGINT % 10000 < 7000
                THEN 'train' ELSE 'test' END AS side
FROM (SELECT DISTINCT id FROM houses)
"""

FEATURE_MIN_MAX_SQL = " UNION ALL ".join(
    f"SELECT '{f}' AS feature, count(*) AS n_rows, min({f}) AS min_value, max({f}) AS max_value "
    f"FROM ({_TYPED}) WHERE {_COMPLETE_27}"
    for f in NUMERIC_FIELDS
)

_LONG_COMPLETE = " UNION ALL ".join(
    f"SELECT id, '{f}' AS feature, {f} AS value FROM ({_TYPED}) WHERE {_COMPLETE_27}" for f in NUMERIC_FIELDS
)

MIN_MAX_SCALED_FEATURES_SQL = f"""
WITH cells AS ({_LONG_COMPLETE}),
     r AS (SELECT feature, min(value) AS lo, max(value) AS hi FROM cells GROUP BY feature)
SELECT c.id, c.feature, c.value,
       CASE WHEN r.hi = r.lo THEN 0.5 ELSE (c.value - r.lo) / CAST(r.hi - r.lo AS DOUBLE) END AS scaled
FROM cells c JOIN r USING (feature)
"""

_LEVEL_CELLS = " UNION ALL ".join(
    f"SELECT id, '{f}' AS field, {f} AS level FROM houses" for f in CATEGORICAL_FIELDS
)

CATEGORY_INDEX_SQL = f"""
SELECT field, level, frequency,
       CAST(row_number() OVER (PARTITION BY field ORDER BY frequency DESC, level) - 1 AS INTEGER) AS level_index
FROM (SELECT field, level, count(*) AS frequency FROM ({_LEVEL_CELLS}) WHERE level IS NOT NULL
      GROUP BY field, level)
"""

ONE_HOT_VECTORS_SQL = f"""
WITH idx AS ({CATEGORY_INDEX_SQL}),
     w AS (SELECT field, CAST(count(*) - 1 AS INTEGER) AS width FROM idx GROUP BY field HAVING count(*) > 1)
SELECT c.id, c.field, idx.level_index, w.width,
       CASE WHEN idx.level_index < w.width THEN idx.level_index END AS hot_position
FROM ({_LEVEL_CELLS}) c JOIN idx ON c.field = idx.field AND c.level = idx.level JOIN w ON c.field = w.field
"""

_BEDS = lenient_int_sql("bedroom_abv_gr")
_BUCKET = "CASE WHEN b IS NULL THEN NULL WHEN b < 3 THEN 0.0 WHEN b < 5 THEN 1.0 ELSE 2.0 END"

BEDROOM_BUCKETS_SQL = f"""
SELECT id, b AS bedrooms, CAST({_BUCKET} AS DOUBLE) AS bucket FROM (SELECT id, {_BEDS} AS b FROM houses)
"""

PRICE_BY_BEDROOM_BUCKET_SQL = f"""
SELECT CAST({_BUCKET} AS DOUBLE) AS bucket, count(*) AS n_rows, avg(price) AS avg_price
FROM (SELECT {_BEDS} AS b, {lenient_int_sql(LABEL)} AS price FROM houses)
WHERE b IS NOT NULL AND price IS NOT NULL
GROUP BY 1
"""

NUMERIC_FEATURE_VECTORS_SQL = f"""
SELECT id, [{", ".join(f"CAST({f} AS DOUBLE)" for f in NUMERIC_FIELDS)}] AS features, {LABEL} AS label
FROM ({_TYPED}) WHERE {_COMPLETE_27}
"""
