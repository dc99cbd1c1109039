"""Task output files are written atomically, even when an attempt fails or two attempts run concurrently."""

import pytest

from homeledger.llm.tasks import create_file


def read_folder_contents(folder):
    return {file.name: file.read_bytes() for file in folder.iterdir()}


def test_failed_attempt_preserves_existing_file_and_leaves_no_temp_files(tmp_path):
    with create_file(f"{tmp_path}/shard") as stream:
        stream.write(b"whole")
    with pytest.raises(ConnectionError), create_file(f"{tmp_path}/shard") as stream:
        stream.write(b"half")
        raise ConnectionError
    assert read_folder_contents(tmp_path) == {"shard": b"whole"}


def test_concurrent_attempts_do_not_interleave_writes(tmp_path):
    with create_file(f"{tmp_path}/shard") as slow_stream:
        slow_stream.write(b"slow ")
        with create_file(f"{tmp_path}/shard") as fast_stream:
            fast_stream.write(b"fast attempt")
            assert "shard" not in read_folder_contents(tmp_path)
        assert read_folder_contents(tmp_path)["shard"] == b"fast attempt"
        slow_stream.write(b"attempt")
    assert read_folder_contents(tmp_path) == {"shard": b"slow attempt"}
