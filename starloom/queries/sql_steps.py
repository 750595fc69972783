"""Shared SQL fragments for the DuckDB statements that accompany the queries."""


def valid_ratings_sql(source: str) -> str:
    """Build a subquery that filters ``source`` to rows with non-null rating columns and a rating from 1 to 5."""
    return f"""(
        SELECT * FROM {source}
        WHERE user_id IS NOT NULL AND parent_asin IS NOT NULL AND timestamp IS NOT NULL AND rating BETWEEN 1 AND 5)"""


def latest_sql(source: str) -> str:
    """Build a subquery that deduplicates ``source`` to the latest row per user-item pair."""
    return f"""(
        SELECT user_id, parent_asin, rating, timestamp FROM {source}
        QUALIFY row_number() OVER (PARTITION BY user_id, parent_asin ORDER BY timestamp DESC, rating DESC) = 1)"""


def single_pass_sql(source: str, k: int = 5) -> str:
    """Build a subquery that filters ``source`` to rows whose user and item each have at least ``k`` rows."""
    return f"""(
        SELECT * FROM {source}
        QUALIFY count(*) OVER (PARTITION BY user_id) >= {k} AND count(*) OVER (PARTITION BY parent_asin) >= {k})"""


def core_sql(source: str, k: int = 5) -> str:
    """Build a subquery for the k-core of ``source``, filtering repeatedly until a pass removes no rows."""
    return f"""(
        WITH RECURSIVE passes AS (
            SELECT *, false AS settled FROM {source}
            UNION ALL
            SELECT * EXCLUDE (settled, n_given), count(*) OVER () = n_given FROM (
                SELECT *, count(*) OVER () AS n_given FROM passes WHERE NOT settled
                QUALIFY count(*) OVER (PARTITION BY user_id) >= {k}
                    AND count(*) OVER (PARTITION BY parent_asin) >= {k}))
        SELECT * EXCLUDE (settled) FROM passes WHERE settled)"""


def explode_sides_sql(source: str) -> str:
    """Build a subquery that explodes each ``source`` row into a user row and an item row with ``side`` and ``id``."""
    return f"(SELECT unnest(['user', 'item']) AS side, unnest([user_id, parent_asin]) AS id, * FROM {source})"


def counts_sql(source: str) -> str:
    """Build a subquery that counts the rows of ``source`` per user and per item."""
    return f"(SELECT side, id, count(*) AS n_ratings FROM {explode_sides_sql(source)} GROUP BY side, id)"


def shape_sql(source: str) -> str:
    """Build a one-row summary subquery for ``source``: size, minimum rows per id and density. Null counts as an id."""
    return f"""(
        SELECT *, n_ratings / nullif(n_users * n_items, 0) AS density FROM (
            SELECT coalesce(sum(n) FILTER (side = 'user'), 0)::BIGINT AS n_ratings,
                count(*) FILTER (side = 'user') AS n_users, count(*) FILTER (side = 'item') AS n_items,
                min(n) FILTER (side = 'user') AS min_per_user, min(n) FILTER (side = 'item') AS min_per_item
            FROM {counts_sql(source)} AS counts(side, id, n)))"""


def json_objects_sql(lines_table: str) -> str:
    """Build a subquery of non-blank lines, where ``record`` is the line if it is a JSON object and null otherwise."""
    return f"""(
        SELECT file_name,
            CASE WHEN json_valid(line) THEN CASE WHEN json_type(line) = 'OBJECT' THEN line END END AS record
        FROM {lines_table} WHERE trim(line, ' ') <> '')"""


CLEANING_CTES = f"""
    complete AS (
        SELECT user_id, parent_asin, rating, timestamp FROM reviews
        WHERE user_id IS NOT NULL AND parent_asin IS NOT NULL AND timestamp IS NOT NULL AND NOT isnan(rating)),
    latest AS {latest_sql("complete")},
    reduced AS {single_pass_sql("latest")},
    ratings AS (SELECT * FROM reduced WHERE rating BETWEEN 1 AND 5)"""

SPLIT_CTES = f"""{CLEANING_CTES},
    folds AS (SELECT *, ('0x' || md5(user_id || '|' || parent_asin)[:8])::BIGINT % 10 AS fold FROM ratings),
    train AS (SELECT * EXCLUDE (fold) FROM folds WHERE fold < 8),
    test AS (SELECT * EXCLUDE (fold) FROM folds WHERE fold >= 8)"""

SCORES_CTE = """
    scores AS (SELECT parent_asin, (sum(rating) + 15) / (count(*) + 5) AS score FROM ratings GROUP BY parent_asin)"""

TITLES_CTE = "titles AS (SELECT parent_asin, min(title) AS title FROM products GROUP BY parent_asin)"

PARSING_CTES = f"""
    typed AS (
        SELECT file_name, record,
            CASE WHEN json_type(record, '$.user_id') = 'VARCHAR' THEN record ->> '$.user_id' END AS user_id,
            CASE WHEN json_type(record, '$.parent_asin') = 'VARCHAR'
                THEN record ->> '$.parent_asin' END AS parent_asin,
            CASE WHEN json_type(record, '$.rating') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN (record ->> '$.rating')::DOUBLE END AS rating,
            CASE WHEN json_type(record, '$.timestamp') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(record ->> '$.timestamp' AS BIGINT) END AS timestamp,
            CASE WHEN json_type(record, '$.text') = 'VARCHAR' THEN record ->> '$.text' END AS text
        FROM {json_objects_sql("review_lines")}),
    parsed AS (
        SELECT file_name,
            CASE WHEN record IS NULL THEN 'malformed'
                WHEN user_id IS NULL OR parent_asin IS NULL OR rating IS NULL OR timestamp IS NULL THEN 'incomplete'
                ELSE 'ok' END AS status,
            user_id, parent_asin, rating, timestamp, text
        FROM typed)"""
