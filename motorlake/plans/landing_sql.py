"""DuckDB SQL for ingesting and profiling landing files. The queries read a view named ``landing_files``."""

from motorlake.insurance.feeds import CARS, CLAIMS, CUSTOMERS, POLICIES, SALES
from motorlake.plans import cleaning_sql as silver
from motorlake.plans import dimensions_sql as gold
from motorlake.plans.anomalies_sql import BRIEFED_CASES
from motorlake.plans.audits_sql import AUDIT_TABLES
from motorlake.sources.landing import Feed

ROUTED_FILES = r"""
SELECT * EXCLUDE (feeds), unnest(if(feeds = [], ['none'], feeds)) AS feed
FROM (
    SELECT *, [
        word FOR word IN ['customers', 'cars', 'policy', 'sales', 'claims']
        IF regexp_matches(file_path, word || '[^/]*\.' || if(word = 'claims', 'json', 'csv') || '$')
    ] AS feeds
    FROM landing_files
)
"""

ROUTE_LANDING_FILES = f"SELECT file_path, feed, strlen(content) AS size_bytes, modified_at FROM ({ROUTED_FILES})"

DUPLICATE_DELIVERIES = f"""
SELECT feed, file_path, modified_at, first(file_path) OVER alike AS original_file,
    first(modified_at) OVER alike AS original_modified_at
FROM ({ROUTED_FILES})
WHERE feed <> 'none' AND content <> ''
WINDOW alike AS (PARTITION BY feed, content ORDER BY modified_at, file_path)
QUALIFY row_number() OVER alike > 1
"""

# One row per (non-empty line, column) pair. Rows from the header line have null values.
CSV_CELLS = rf"""
WITH lines AS (
    SELECT feed, file_path, modified_at, unnest(all_lines) AS line, generate_subscripts(all_lines, 1) AS line_no
    FROM (
        SELECT *, regexp_split_to_array(regexp_replace(content, '^\x{{FEFF}}', ''), '\r?\n') AS all_lines
        FROM ({ROUTED_FILES}) WHERE feed NOT IN ('claims', 'none')
    )
),
records AS (
    SELECT *, first(texts) OVER in_file AS headers, line_no > first(line_no) OVER in_file AS is_data
    FROM (
        SELECT *, [
            regexp_replace(text, '^"(.*)"$', '\1') FOR text IN regexp_extract_all(',' || line, ',("[^"]*"|[^,]*)', 1)
        ] AS texts
        FROM lines WHERE line <> ''
    )
    WINDOW in_file AS (PARTITION BY feed, file_path ORDER BY line_no)
)
SELECT feed, file_path, modified_at, line_no, is_data, lower(cell[1]) AS field,
    if(is_data, nullif(cell[2], ''), NULL) AS value
FROM (SELECT *, unnest(list_zip(headers, texts)) AS cell FROM records)
WHERE cell[1] NOTNULL
"""

# One row per JSON object, with its position in the file.
JSON_OBJECTS = f"""
SELECT feed, file_path, modified_at, unnest(objects) AS object, generate_subscripts(objects, 1) AS object_no
FROM (
    SELECT *, if(json_type(document) = 'ARRAY', json_extract(document, '$[*]'), [document]) AS objects
    FROM (SELECT *, CASE WHEN json_valid(content) THEN content::JSON END AS document FROM ({ROUTED_FILES}))
    WHERE feed = 'claims'
)
WHERE list_bool_and([json_type(object) = 'OBJECT' FOR object IN objects])
"""

TYPE_PREDICATES = {
    "int": r"value SIMILAR TO '[+-]?\d+' AND try_cast(value AS INT) NOTNULL",
    "bigint": r"value SIMILAR TO '[+-]?\d+' AND try_cast(value AS BIGINT) NOTNULL",
    "double": r"value SIMILAR TO '[+-]?\d+(\.\d+)?'",
    "date": r"value SIMILAR TO '\d{4}-\d\d-\d\d' AND try_cast(value AS DATE) NOTNULL AND value >= '0001'",
    "string": "true",
}


def _typed_cells_sql(feed: Feed) -> str:
    header_to_column = {
        feed.other_headers.get(name, name): name for name in feed.columns
    }
    schema_rows = ", ".join(
        f"('{header}', '{name}', '{feed.columns[name]}')"
        for header, name in header_to_column.items()
    )
    type_checks = " ".join(
        f"WHEN '{data_type}' THEN {condition}"
        for data_type, condition in TYPE_PREDICATES.items()
    )
    return f"""
SELECT *, value NOTNULL AND NOT CASE expected_type {type_checks} END AS misfit
FROM ({CSV_CELLS}) LEFT JOIN (VALUES {schema_rows}) AS declared(field, target, expected_type) USING (field)
WHERE feed = '{feed.keyword}' AND is_data
"""


def _ingest_csv_sql(feed: Feed) -> str:
    columns = ", ".join(
        f"(max(value) FILTER (target = '{name}' AND NOT misfit))::{data_type} AS {name}"
        for name, data_type in feed.columns.items()
    )
    return f"""
SELECT {columns},
    string_agg(field || '=' || value, '|' ORDER BY field) FILTER (misfit) AS misfits,
    string_agg(field || '=' || value, '|' ORDER BY field) FILTER (target ISNULL) AS new_fields,
    file_path
FROM ({_typed_cells_sql(feed)})
GROUP BY file_path, line_no
"""


INGEST_CUSTOMERS = _ingest_csv_sql(CUSTOMERS)
INGEST_CARS = _ingest_csv_sql(CARS)
INGEST_POLICIES = _ingest_csv_sql(POLICIES)
INGEST_SALES = (
    _ingest_csv_sql(SALES) + "HAVING count(value) FILTER (misfit IS NOT TRUE) > 0"
)

INGEST_CLAIMS = f"""
SELECT {", ".join(f"members['{name}'] AS {name}" for name in CLAIMS.columns)},
    nullif(array_to_string([
        entry.key || '=' || entry.value FOR entry IN list_sort(map_entries(members))
        IF entry.key NOT IN {tuple(CLAIMS.columns)}
    ], '|'), '') AS new_fields,
    file_path
FROM (
    SELECT file_path, map_from_entries([(lower(key), object ->> key) FOR key IN json_keys(object)]) AS members
    FROM ({JSON_OBJECTS})
)
"""

RESCUED_VALUES = " UNION ALL ".join(
    f"SELECT feed, file_path, line_no, field, value AS raw_value, expected_type "
    f"FROM ({_typed_cells_sql(feed)}) WHERE misfit"
    for feed in (CUSTOMERS, CARS, POLICIES, SALES)
)


def _infer_types_sql(cells_sql: str) -> str:
    return f"""
SELECT feed, field, count(value) AS value_count,
    count(*) FILTER ({TYPE_PREDICATES["bigint"]}) AS integer_count,
    count(*) FILTER ({TYPE_PREDICATES["double"]}) AS number_count,
    count(*) FILTER ({TYPE_PREDICATES["date"]}) AS date_count,
    count(*) FILTER (lower(value) IN ('true', 'false')) AS boolean_count,
    CASE value_count
        WHEN 0 THEN 'string' WHEN integer_count THEN 'bigint' WHEN number_count THEN 'double'
        WHEN date_count THEN 'date' WHEN boolean_count THEN 'boolean' ELSE 'string'
    END AS inferred_type
FROM ({cells_sql})
GROUP BY feed, field
"""


def _new_csv_values_sql(feed: Feed) -> str:
    id_exprs = (
        f"max(value) FILTER (target = '{name}' AND NOT misfit) OVER record"
        for name in feed.id_columns
    )
    return f"""
SELECT feed, file_path, coalesce({", ".join(id_exprs)})::BIGINT::VARCHAR AS record_id, field, value
FROM ({_typed_cells_sql(feed)})
WINDOW record AS (PARTITION BY file_path, line_no)
QUALIFY target ISNULL AND value NOTNULL
"""


INFER_COLUMN_TYPES = _infer_types_sql(CSV_CELLS)

TYPED_NEW_FIELDS = f"""
WITH new_values AS (
    {" UNION ALL ".join(map(_new_csv_values_sql, (CUSTOMERS, CARS, POLICIES, SALES)))}
    UNION ALL
    SELECT feed, file_path, max(value) FILTER (field = 'claimid') OVER (PARTITION BY file_path, object_no), field, value
    FROM (
        SELECT *, lower(key) AS field, object ->> key AS value
        FROM (SELECT *, unnest(json_keys(object)) AS key FROM ({JSON_OBJECTS}))
    )
    QUALIFY field NOT IN {tuple(CLAIMS.columns)} AND value NOTNULL
)
SELECT feed, file_path, record_id, field, value AS raw_value, inferred_type,
    if(inferred_type = 'bigint', value, NULL)::BIGINT AS bigint_value,
    if(inferred_type = 'double', value, NULL)::DOUBLE AS double_value,
    if(inferred_type = 'date', value, NULL)::DATE AS date_value,
    if(inferred_type = 'boolean', value, NULL)::BOOLEAN AS boolean_value
FROM new_values JOIN ({_infer_types_sql("FROM new_values")}) USING (feed, field)
"""

SCHEMA_DRIFT_HISTORY = f"""
WITH sightings AS (
    SELECT *, dense_rank() OVER (PARTITION BY feed ORDER BY modified_at, file_path) AS file_no,
        count(DISTINCT file_path) OVER (PARTITION BY feed) AS files
    FROM (
        SELECT feed, file_path, modified_at, field FROM ({CSV_CELLS})
        UNION SELECT feed, file_path, modified_at, lower(unnest(json_keys(object))) FROM ({JSON_OBJECTS})
    )
)
SELECT feed, field, arg_min(file_path, file_no) AS first_file, min(modified_at) AS first_seen,
    max(modified_at) AS last_seen, count(*) AS files_with, max(files) - count(*) AS files_without,
    min(file_no) > 1 AS added_later
FROM sightings
GROUP BY feed, field
"""

FEED_QUERIES = {
    "customers": (INGEST_CUSTOMERS, silver.CLEAN_CUSTOMERS),
    "cars": (INGEST_CARS, silver.CLEAN_CARS),
    "policies": (INGEST_POLICIES, silver.CLEAN_POLICIES),
    "sales": (INGEST_SALES, silver.CLEAN_SALES),
    "claims": (INGEST_CLAIMS, silver.CLEAN_CLAIMS),
}


def full_refresh_sql(file_filter: str, query: str) -> str:
    """Build SQL that runs ``query`` on raw tables produced by a full load of the files matching ``file_filter``."""
    bronze_ctes = ", ".join(
        f"raw_{feed} AS MATERIALIZED (SELECT *, NULL::VARCHAR AS rescued_data, now() AS load_timestamp "
        f"FROM (SELECT COLUMNS(lambda name: name NOT IN ('misfits', 'new_fields')) FROM ({ingest_sql})))"
        for feed, (ingest_sql, _) in FEED_QUERIES.items()
    )
    return f"WITH landing_files AS (FROM landing_files WHERE {file_filter}), {bronze_ctes} FROM ({query})"


def _row_counts_sql(count_column: str) -> str:
    datasets = [
        *((f"ingest_{feed}", "bronze", f"FROM raw_{feed}") for feed in FEED_QUERIES),
        *(
            (f"clean_{feed}", "silver", clean_sql)
            for feed, (_, clean_sql) in FEED_QUERIES.items()
        ),
        *(
            (f"quarantine_{feed}", "silver", quarantine_sql)
            for feed, (quarantine_sql, _) in AUDIT_TABLES.items()
        ),
        *(
            (f"issues_{feed}", "silver", issues_sql)
            for feed, (_, issues_sql) in AUDIT_TABLES.items()
        ),
        ("issues_combined", "silver", silver.ISSUES_COMBINED),
        ("dim_customers", "gold", gold.DIM_CUSTOMERS),
        ("dim_cars", "gold", gold.DIM_CARS),
        ("dim_policy", "gold", gold.DIM_POLICY),
        ("fact_claims", "gold", gold.FACT_CLAIMS),
        ("fact_sales", "gold", gold.FACT_SALES),
        ("business_insights", "gold", "FROM range(10)"),
        ("claim_anomaly_briefs", "gold", BRIEFED_CASES),
        ("issue_explanations", "gold", silver.ISSUES_COMBINED),
    ]
    return " UNION ALL ".join(
        f"SELECT '{name}' AS dataset, '{layer}' AS layer, count(*) AS {count_column} FROM ({query})"
        for name, layer, query in datasets
    )


REFRESH_WAREHOUSE = f"""
FROM ({full_refresh_sql("modified_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'", _row_counts_sql("rows_after_first"))})
JOIN ({full_refresh_sql("true", _row_counts_sql("rows_after_second"))}) USING (dataset, layer)
"""
