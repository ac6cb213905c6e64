"""Tests for object store file access, using a local directory as a mock bucket."""

from types import SimpleNamespace
from uuid import uuid4

import numpy as np
import pytest
from pyarrow import fs

from tillstream.llm import files
from tillstream.llm.hash_arrays import HashArrays


@pytest.fixture
def store(tmp_path, monkeypatch):
    """Mock a bucket with a local directory and record the URI of each client opened."""
    bucket, opened_uris = uuid4().hex, []
    (tmp_path / bucket).mkdir()

    def from_uri(uri):
        opened_uris.append(uri)
        return fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem()), bucket

    client_factory = SimpleNamespace(from_uri=from_uri)
    mock_fs = SimpleNamespace(
        FileSystem=client_factory, LocalFileSystem=fs.LocalFileSystem
    )
    monkeypatch.setattr(files, "fs", mock_fs)
    return SimpleNamespace(bucket=bucket, folder=tmp_path / bucket, opened=opened_uris)


@pytest.mark.parametrize("location", ["/a b/c", "file:/a b/c", "file:///a b/c"])
def test_local_locations_resolve_to_plain_paths(location):
    assert files.resolve_filesystem(location) == (fs.LocalFileSystem(), "/a b/c")


def test_reuses_one_client_per_s3a_bucket(store):
    for name in ("first", "100% odd name"):
        with files.create_file(f"s3a://{store.bucket}/{name}") as file:
            file.write(b"content")
        with files.open_file(f"s3a://{store.bucket}/{name}") as file:
            assert file.read() == (store.folder / name).read_bytes() == b"content"
    assert store.opened == [f"s3://{store.bucket}/"]


@pytest.mark.usefixtures("spark")
def test_shard_is_downloaded_once_and_read_from_local_cache(store):
    table = HashArrays(f"s3a://{store.bucket}", 1, 1, 64)
    hashes = np.array([3, 2**63], np.uint64)
    table.write(0, hashes, [np.array([7, 8])])
    assert table.lookup(hashes).tolist() == [[7], [8]]
    (shard,) = store.folder.iterdir()
    shard.write_bytes(b"damage made up for the test")
    assert table.lookup(hashes).tolist() == [[7], [8]]
