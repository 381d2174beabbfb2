"""Edge-case variants of the sample tables that preserve key and non-nullable columns."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

KEY_COLUMNS = {
    "songs": {"track_id"},
    "listeners": {"user_id"},
    "song_streams": {"user_id", "track_id"},
    "assessments": {"id_assessment", "code_module", "code_presentation"},
    "student_info": {"id_student", "code_module", "code_presentation"},
    "student_registration": {"id_student", "code_module", "code_presentation"},
    "student_assessment": {"id_assessment", "id_student"},
    "vle_activity": {"id_student", "code_module", "code_presentation", "id_site"},
    "page_fetches": {"fetch_id", "url", "fetched_at"},
    "landing_files": {"object_key", "last_modified", "file_text"},
    "bank_contacts": {"contact_id"},
    "plane_orders": set(),
    "customer": {"c_custkey"},
    "lineitem": {"l_orderkey"},
    "events": {"event_id"},
    "documents": {"doc_id"},
}

# Synthetic values that tend to break quoting, parsing, ordering and arithmetic.
EDGE_CASE_VALUES = {
    pa.string(): [
        None,
        "",
        " ",
        " padded ",
        "a,b",
        'say "hi"',
        '"',
        "back\\",
        "two\nlines",
        "cr\r\nlf",
        "#x",
        "😀",
        "ｚ",
    ],
    pa.int32(): [None, 0, -1, 2**31 - 1, -(2**31)],
    pa.int64(): [None, 0, -1, 2**40, -(2**40)],
    pa.float64(): [
        None,
        0.0,
        -0.0,
        0.4,
        0.8,
        float("nan"),
        float("inf"),
        float("-inf"),
        1e15,
    ],
    pa.timestamp("us"): [None, -1, 1_710_037_800_000_001],
}


def _make_empty_table(table: pa.Table, _keys: set[str]) -> pa.Table:
    return table.slice(0, 0)


def _make_keys_only_table(table: pa.Table, keys: set[str]) -> pa.Table:
    columns = [
        table[f.name] if f.name in keys else pa.nulls(len(table), f.type)
        for f in table.schema
    ]
    return pa.table(columns, table.column_names)


def _make_edge_case_table(table: pa.Table, keys: set[str]) -> pa.Table:
    rng = random.Random(7)

    def inject_edge_cases(field: pa.Field) -> pa.Array:
        edge_cases = pa.array(
            EDGE_CASE_VALUES.get(field.type, [None]), field.type
        ).to_pylist()
        values = [
            rng.choice(edge_cases) if rng.random() < 0.15 else v
            for v in table[field.name].to_pylist()
        ]
        return pa.array(values, field.type)

    return pa.table(
        [
            table[f.name] if f.name in keys else inject_edge_cases(f)
            for f in table.schema
        ],
        table.column_names,
    )


VARIANTS = {
    "empty": _make_empty_table,
    "only_keys": _make_keys_only_table,
    "awkward": _make_edge_case_table,
}


def write_variant(variant: str, source_dir: Path, target_dir: Path) -> str:
    for table_name, keys in KEY_COLUMNS.items():
        table = pq.read_table(source_dir / f"{table_name}.parquet")
        pq.write_table(
            VARIANTS[variant](table, keys), target_dir / f"{table_name}.parquet"
        )
    return str(target_dir)


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
