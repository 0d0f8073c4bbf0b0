"""Tests for directory listing and byte-range copies, using real files with synthetic content."""

import os
import random
import zlib
from functools import reduce
from itertools import accumulate
from operator import xor

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyarrow import fs
from pyspark.errors import PythonException
from pyspark.sql.functions import col
from evenkeel.sources import folders, task_files
from tests.support import assert_same_rows, write_files


@given(st.lists(st.binary(max_size=40), min_size=1, max_size=5))
def test_crc_contributions_combine_to_file_checksum(chunks):
    content = b"".join(chunks)
    end_offsets = accumulate(map(len, chunks))
    contributions = (
        task_files.crc_share(zlib.crc32(chunk), len(content) - end)
        for chunk, end in zip(chunks, end_offsets)
    )
    assert reduce(xor, contributions) == zlib.crc32(content)


def test_lists_hidden_and_empty_files_without_reading_content(spark, tmp_path):
    files = {"a/_b.csv": "", "a/.c.csv": "x", "a/é 100%:[1].csv": "xyz", "top.txt": ""}
    root = write_files(tmp_path, files | {"a/b/c/deep": "12", "a/_temporary/part": ""})
    # Reading this 1 TiB sparse file would take hours.
    os.truncate(tmp_path / "top.txt", 1 << 40)
    (tmp_path / "a" / "broken").symlink_to(tmp_path / "nowhere")
    expected = [("a/", "_b.csv", 0), ("a/", ".c.csv", 1), ("a/", "é 100%:[1].csv", 3)]
    expected.append(("", "top.txt", 1 << 40))
    for max_depth, nested_files in ((1, []), (None, [("a/b/c/", "deep", 2)])):
        files_df = folders.list_files(spark, root, max_depth).select(
            "folder", "name", "size_bytes"
        )
        assert_same_rows(files_df, expected + nested_files)
    with pytest.raises(FileNotFoundError):
        folders.list_files(spark, f"{root}/absent")


def test_listing_tolerates_non_utf8_filename(tmp_path):
    (tmp_path / os.fsdecode("Übersicht.csv".encode("latin-1"))).touch()
    (entry,) = task_files.list_folder(str(tmp_path))
    assert entry["name"] == "\N{REPLACEMENT CHARACTER}bersicht.csv"


def test_copy_range_supports_offsets_beyond_4_gib(tmp_path):
    source, start = tmp_path / "source", (1 << 32) + 5
    with task_files.open_for_write_at(str(source), start) as file:
        file.write(b"\xff\x00tail")
    metadata = {"size_bytes": start + 6, "modified_ns": source.stat().st_mtime_ns}
    target = f"file:{tmp_path}/copy"
    (result,) = task_files.copy_range(
        str(source), target, **metadata, start=start, end=start + 6
    )
    assert result == {"crc_share": zlib.crc32(b"\xff\x00tail")}
    for _ in range(2):
        assert list(task_files.finish_copy(target, **metadata)) == [
            {"copied_bytes": start + 6}
        ]
    assert (
        b"".join(task_files.read_chunks(target, start - 1, start + 6))
        == b"\x00\xff\x00tail"
    )


def test_copy_streams_to_unmounted_object_store(tmp_path, monkeypatch):
    # Use a local directory as a fake S3 bucket with a dummy name.
    monkeypatch.setitem(
        task_files._filesystem_cache,
        "s3://made-up/",
        (fs.LocalFileSystem(), str(tmp_path)),
    )
    (tmp_path / "a").write_bytes(b"abc")
    (entry,) = task_files.list_folder("s3a://made-up/")
    copy_kwargs = dict(
        target="s3a://made-up/out/a.gz", size_bytes=3, modified_ns=entry["modified_ns"]
    )
    list(task_files.copy_range("s3a://made-up/a", **copy_kwargs, start=0, end=3))
    list(task_files.finish_copy(**copy_kwargs))
    assert (tmp_path / "out" / "a.gz").read_bytes() == b"abc"


def test_copy_preserves_existing_target_when_source_changes(spark, tmp_path):
    write_files(tmp_path, {"raw/a": "first", "out/a": "earlier"})
    files_df = folders.list_files(spark, str(tmp_path / "raw")).withColumn(
        "target", col("name")
    )
    write_files(tmp_path, {"raw/a": "second"})
    with pytest.raises(PythonException, match="SourceChanged"):
        folders.copy_files(files_df, str(tmp_path / "out"))
    assert (tmp_path / "out" / "a").read_text() == "earlier"
