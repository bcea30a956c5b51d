"""DuckDB common table expressions that parse the CDC feed, shared by job and report queries."""

# ``envelopes``: one row per raw record.
ENVELOPES_CTE = """
documents AS (
    SELECT seq, arrived_at, CASE WHEN try(json_type(payload)) = 'OBJECT' THEN payload::JSON END AS doc
    FROM ods_base_db
),
envelopes AS (
    SELECT seq, arrived_at, doc IS NULL AS unreadable, doc ->> '$.table' AS table_name,
           doc ->> '$.type' AS change_type, doc ->> '$.pkNames[*]' AS key_names,
           [CASE WHEN json_type(element) = 'OBJECT' THEN element::MAP(VARCHAR, VARCHAR) END
            FOR element IN json_extract(doc, '$.data[*]')] AS data
    FROM documents
)"""

# ``changes``: one row per valid change. ``cells`` maps column names to values; ``place`` is the position in the feed.
CHANGES_CTE = f"""{ENVELOPES_CTE},
elements AS (
    SELECT * EXCLUDE (data), unnest(data) AS cells, (generate_subscripts(data, 1) - 1)::INT AS row_pos
    FROM envelopes
    WHERE table_name IS NOT NULL AND change_type <> ''
),
changes AS (
    SELECT seq, row_pos, arrived_at, table_name, change_type[1] AS operation, cells,
           try_cast(cells[key_names[1]] AS BIGINT) AS id, row_number() OVER (ORDER BY seq, row_pos) AS place
    FROM elements
    WHERE regexp_full_match(cells[key_names[1]], '[0-9]{{1,18}}')
)"""

# ``changed_cells``: one row per column present in a change.
CHANGED_CELLS_CTE = f"""{CHANGES_CTE},
changed_cells AS (
    SELECT table_name, id, seq, row_pos, place, unnest(map_keys(cells)) AS name,
           unnest([coalesce(cell, '') FOR cell IN map_values(cells)]) AS value
    FROM changes
)"""

ROW_KEY_EXPR = "reverse(repeat('0', 10 - len(id::VARCHAR)) || id)"


def integer_in(text: str) -> str:
    """Return SQL that parses the expression ``text`` as an integer, yielding null if it is invalid."""
    return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN try_cast({text} AS BIGINT) END"


def number_in(text: str) -> str:
    """Return SQL that parses the expression ``text`` as a double, yielding null if it is invalid."""
    return f"CASE WHEN regexp_full_match({text}, '[0-9.eE+-]+') THEN try_cast({text} AS DOUBLE) END"
