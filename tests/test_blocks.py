"""Tests for restoring files from their blocks, using synthetic data."""

import random
from datetime import datetime, timedelta

from tests.made_up import create_df
from tillstream import storage
from tillstream.sources.blocks import restore_files
from tillstream.sources.files import ARRIVAL_FOLDER, FILE_ID_FOLDER

BLOCKS_SCHEMA = (
    "file_id bigint, block_no bigint, modified_at timestamp_ntz, content binary"
)


def test_large_file_is_assembled_in_parts_and_restored_byte_for_byte(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(1)
    epoch = datetime(1970, 1, 1)
    contents = [rng.randbytes(5) for _ in range(20_000)]
    rows = [
        (1, i, epoch + timedelta(microseconds=i % 7001), content)
        for i, content in enumerate(contents, 1)
    ]
    rows.append((2, 1, epoch, b""))
    rng.shuffle(rows)
    scratch = tmp_path / "scratch"
    target = tmp_path / "target"
    monkeypatch.setattr(storage, "shared_dir", lambda _: str(scratch))

    restore_files(create_df(spark, BLOCKS_SCHEMA, rows), str(target))

    files = {
        str(path.parent.relative_to(target)): path.read_bytes()
        for path in target.rglob("*")
        if path.is_file()
    }
    assert files == {
        f"{ARRIVAL_FOLDER}=7000/{FILE_ID_FOLDER}=1": b"".join(contents),
        f"{ARRIVAL_FOLDER}=0/{FILE_ID_FOLDER}=2": b"",
    }
    part_sizes = [path.stat().st_size for path in scratch.rglob("*") if path.is_file()]
    assert sum(part_sizes) == 100_000 and max(part_sizes) < sum(part_sizes) / 4
