import os
import random
from datetime import datetime

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyhouse.sources.blocks import read_records
from tallyhouse.sources.folders import Folder
from tests.support.compare import assert_rows


def test_listing_preserves_file_names_mtimes_and_sizes(spark, tmp_path):
    root = tmp_path / "drop [1] %41 é"
    contents = {"a.csv": "x", "_b:1.csv": "y", ".c.gz": "z", "empty": ""}
    contents |= {"day=1/b +%20 é.csv": "é", "_x/.y/c.csv": "\n"}
    for name, content in contents.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text(content)
        os.utime(root / name, (86_400, 86_400))
    expected = [
        (name, datetime(1970, 1, 2), len(content.encode()), content)
        for name, content in contents.items()
    ]
    assert_rows(Folder.list(spark, f"{root}/").texts(), expected)
    assert_rows(Folder.list(spark, str(root), recursive=False).texts(), expected[:4])
    assert_rows(
        Folder.list(spark, f"file://{root}")
        .where(F.col("object_key").startswith("a."))
        .texts(),
        expected[:1],
    )


def test_empty_folder_lists_no_files_and_missing_folder_raises(spark, tmp_path):
    assert_rows(Folder.list(spark, str(tmp_path)).texts(), [])
    with pytest.raises(FileNotFoundError):
        Folder.list(spark, f"{tmp_path}/absent")


@pytest.mark.parametrize("block_bytes", [1, 2, 7, 5000])
def test_every_line_belongs_to_exactly_one_block(block_bytes):
    rng = random.Random(block_bytes)
    for _ in range(50):
        content = b"".join(
            rng.choices([b"\n", b"a", b"b" * block_bytes * 3], k=rng.randrange(12))
        )
        blocks = [
            (start, min(block_bytes, len(content) - start))
            for start in range(0, len(content) or 1, block_bytes)
        ]
        lines = [
            line
            for block in blocks
            for line in read_records(pa.BufferReader(content), *block).to_pylist()
        ]
        assert lines == content.splitlines(keepends=True)
