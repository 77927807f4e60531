"""Tests for stored tables, CSV results, file listings and encrypted packages."""

import base64
import datetime
import hashlib
import json
import os
from contextlib import nullcontext
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from tests.support import INF, NAN, assert_rows, limits, table, tuples
from voxcohort import commands
from voxcohort.operators.blobs import build_file_manifest
from voxcohort.plans.corpus import verify_package
from voxcohort.runtime import hadoop_path
from voxcohort.sources import listing, manifests, store
from voxcohort.sources.files import read_lines
from voxcohort.sources.listing import LISTING_PAGE_SIZE, list_files, iter_path_pages
from voxcohort.sources.store import (
    PARTS_PER_MERGE,
    StoredTable,
    read_parquet,
    save_results,
)

# Dummy encryption key, for tests only.
KEY = b"thirty-two bytes, only for tests"


def test_incomplete_commit_is_ignored_but_not_deleted(spark, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path))
    assert stored_table.appended("id bigint").isEmpty()
    stored_table.write(spark.range(2))
    incomplete_commit = tmp_path / "commit-00000002"
    spark.range(100, 101).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(str(incomplete_commit))
    assert_rows(stored_table.latest(), [(0,), (1,)])
    stored_table.write(stored_table.missing(spark.range(3), ["id"]))
    assert_rows(stored_table.appended("id bigint"), [(0,), (1,), (2,)])
    assert incomplete_commit.exists()


def test_restart_reads_manifest_and_few_parts_regardless_of_commit_count(
    spark, tmp_path
):
    stored_table = StoredTable(spark, str(tmp_path))
    hadoop_path_spy = mock.Mock(side_effect=hadoop_path)
    for i in range(1, 301):
        (commit_dir := tmp_path / f"commit-{i:08d}").mkdir()
        pq.write_table(pa.table({"id": [-i]}), commit_dir / "rows.parquet")
        (commit_dir / "_SUCCESS").touch()
    with limits(spark, {PARTS_PER_MERGE: 3}):
        for i in range(14):
            stored_table.append(spark.range(i, i + 1, numPartitions=1))
    with mock.patch.object(
        manifests, "hadoop_path", hadoop_path_spy
    ), mock.patch.object(store, "hadoop_path", None):
        parts = stored_table.parts()
    assert [os.path.basename(path)[:15] for path in parts] == [
        *["merged-00000307", "merged-00000310", "merged-00000313"],
        "commit-00000314",
    ]
    assert hadoop_path_spy.call_count <= 10
    assert_rows(stored_table.appended("id bigint"), [(i,) for i in range(-300, 14)])


def test_failure_during_compaction_does_not_lose_or_duplicate_rows(spark, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path))
    with limits(spark, {PARTS_PER_MERGE: 2}):
        stored_table.append(spark.range(2))
        with mock.patch.object(
            manifests.Manifest, "publish", side_effect=OSError
        ), pytest.raises(OSError):
            stored_table.append(spark.range(2, 3))
        assert_rows(stored_table.missing(spark.range(4), ["id"]), [(3,)])
        stored_table.append(spark.range(3, 4).withColumn("note", lit("new column")))
    assert len(stored_table.parts()) == 1 and len(stored_table.commits()) == 3
    assert_rows(
        stored_table.appended("id bigint, note string"),
        [(0, None), (1, None), (2, None), (3, "new column")],
    )
    with pytest.raises(RuntimeError, match="another writer"):
        manifests.Manifest(version=1).publish(spark, str(tmp_path))


def test_results_round_trip_and_overwrite_previous_output(spark, tmp_path):
    # Synthetic edge cases for CSV quoting and escaping.
    texts = [
        "NULL",
        " padded\t",
        'a,"b"',
        '"',
        '""',
        "end\\",
        '\\"',
        "x\r\ny\nz\r",
        "\r",
        "#note",
        "Δ ≥ 😀",
        "nul\0",
        None,
    ]
    timestamp = datetime.datetime(2024, 3, 31, 1, 30, 0, 123456, datetime.UTC)
    arrays = [None, [], [None, "", 'x"y']]
    rows = [
        (text, 0.1 + 0.2 * i, arrays[i % 3], [{"gain": 5e-324}], timestamp)
        for i, text in enumerate(texts)
    ]
    schema = "text string, number double, names array<string>, gains array<struct<gain: double>>, at timestamp"
    save_results(table(spark, schema, rows[0]), str(tmp_path))
    saved_df = save_results(
        table(spark, schema, *rows, ("", INF, None, [None, {"gain": NAN}], timestamp)),
        str(tmp_path),
    )
    assert_rows(saved_df, [*rows, ("", None, None, [None, {"gain": None}], timestamp)])


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    (tmp_path / "list.txt").write_text("".join(f"line {i}\n" for i in range(1, 301)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", 500)
    try:
        assert_rows(
            read_lines(spark, str(tmp_path)).drop("file_path"),
            [(i, f"line {i}") for i in range(1, 301)],
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize(
    ("paths", "root"),
    [
        (["/a/site_1/x", "/a/site_10/y", "/a/site_1-b/z"], "/a"),
        (["/a/é/x"], "/a/é"),
        (["/a/x", "/b/x"], ""),
        (["/a/b/c/x", "/a/b/y"], "/a/b"),
    ],
)
def test_root_is_common_parent_directory(spark, paths, root):
    manifest = build_file_manifest(
        table(spark, "file_path string, size bigint", *[(path, 1) for path in paths])
    )
    assert_rows(
        manifest.select("root", "rel_name"),
        [(root, path[len(root) + 1 :]) for path in paths],
    )


def test_listing_includes_empty_and_hidden_files_and_enforces_limit(spark, tmp_path):
    (tmp_path / "a b" / "deep").mkdir(parents=True)
    sizes = {"a b/deep/empty": 0, "a b/_hidden": 2, "100%.wav": 3}
    for name, size in sizes.items():
        (tmp_path / name).write_bytes(bytes(size))
    files = list_files(spark, str(tmp_path))
    assert_rows(
        build_file_manifest(files, 3).select("rel_name", "size", "sendable"),
        [(n, s, s > 0) for n, s in sizes.items()],
    )
    with pytest.raises(ValueError, match="exceed the limit"):
        build_file_manifest(files, 2)


@pytest.mark.parametrize("mounted", [True, False], ids=["mounted", "as if remote"])
def test_paginated_listing_returns_all_files(spark, tmp_path, monkeypatch, mounted):
    monkeypatch.setattr(listing, "is_mounted", lambda _path: mounted)
    (tmp_path / "below" / "empty").mkdir(parents=True)
    sizes = {
        tmp_path / subdir / f"{i} é.wav": i
        for i in range(23)
        for subdir in ("", "below")
    }
    for path, size in sizes.items():
        path.write_bytes(bytes(size))
    with limits(spark, {LISTING_PAGE_SIZE: 7}):
        assert_rows(
            list_files(spark, str(tmp_path)),
            [(str(path), size) for path, size in sizes.items()],
        )
        assert list_files(spark, f"{tmp_path}/below/empty").isEmpty()


def test_directory_pages_are_read_lazily(tmp_path):
    for i in range(10):
        (tmp_path / str(i)).touch()
    entries = iter(list(os.scandir(tmp_path)))
    with mock.patch.object(os, "scandir", return_value=nullcontext(entries)):
        assert len(next(iter_path_pages(str(tmp_path), 4))) == 4
    assert len(list(entries)) == 6


@pytest.fixture(scope="module")
def package(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("package")
    contents = {
        "long": bytes(range(256)) * 12,
        "_exact": b"0123456789",
        "twin": b"0123456789",
        "empty": b"",
    }
    (base_dir / "corpus").mkdir()
    for name, content in contents.items():
        (base_dir / "corpus" / name).write_bytes(content)
    (base_dir / "key").write_bytes(KEY)
    manifest = commands.package(
        spark,
        f"{base_dir}/corpus",
        f"{base_dir}/key",
        f"{base_dir}/out",
        chunk_bytes=10,
    )
    return (
        contents,
        manifest,
        read_parquet(spark, f"{base_dir}/out/chunks"),
        base_dir / "out",
    )


def test_every_file_is_restored_from_its_chunks(package):
    contents, manifest, _, _ = package
    expected = [("empty", "rejected", 0, 0, None)]
    for name, content in contents.items():
        if n_chunks := -(-len(content) // 10):
            expected.append(
                (
                    name,
                    "complete",
                    n_chunks,
                    len(content) + 28 * n_chunks,
                    hashlib.sha256(content).hexdigest(),
                )
            )
    assert_rows(
        manifest.select(
            "rel_name", "status", "n_chunks", "stored_bytes", "restored_sha256"
        ),
        expected,
    )


def test_nonces_are_unique_and_key_is_not_leaked(package, capsys):
    _, manifest, chunks, output_dir = package
    encrypted_chunks = chunks.join(manifest, "rec_id").collect()
    assert len({bytes(row.sealed[:12]) for row in encrypted_chunks}) == len(
        encrypted_chunks
    )
    for row in encrypted_chunks:
        assert row.sealed[:12] == row.nonce_prefix + row.chunk_no.to_bytes(4, "little")
        iv = base64.b64encode(row.nonce_prefix).decode()
        expected_aad = {
            "aeadversion": 1,
            "chunkcount": row.n_chunks,
            "chunksize": 10,
            "iv": iv,
            "aeadterminator": 1,
        }
        assert row.associated_data == json.dumps(expected_aad, separators=(",", ":"))
    assert not any(
        KEY in path.read_bytes() for path in output_dir.rglob("*") if path.is_file()
    )
    verify_package(manifest, chunks, KEY, 10).explain(extended=True)
    assert KEY.hex() not in capsys.readouterr().out.lower()


def test_missing_chunk_or_wrong_key_fails_verification(package):
    _, manifest, chunks, _ = package

    def get_complete_files(chunks_df, key):
        verified_df = verify_package(manifest, chunks_df, key, 10)
        return sorted(
            tuples(verified_df.where(col("status") == "complete").select("rel_name"))
        )

    assert get_complete_files(chunks.where(col("chunk_no") != 300), KEY) == [
        ("_exact",),
        ("twin",),
    ]
    assert get_complete_files(chunks.repartition(3, "chunk_no"), KEY) == [
        ("_exact",),
        ("long",),
        ("twin",),
    ]
    assert get_complete_files(chunks, KEY[::-1]) == []
