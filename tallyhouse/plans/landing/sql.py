"""Plain DuckDB SQL equivalent of the ingestion query that needs no file parsing."""

CONTACTS_TO_STORE = """
SELECT contact_id AS id, attribute_name, attribute_value
FROM (SELECT COLUMNS(*)::VARCHAR FROM bank_contacts)
UNPIVOT INCLUDE NULLS (attribute_value FOR attribute_name IN (COLUMNS(* EXCLUDE contact_id)))
"""
