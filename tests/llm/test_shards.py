"""Tests for atomic shard writes: a failed or duplicate task attempt never publishes a partial file."""

import pytest

from turnout.llm.shards import creating


def test_only_completed_attempts_are_committed(tmp_path):
    target = tmp_path / "new folder" / "shard.gz"
    with pytest.raises(ConnectionError), creating(target.as_uri()) as stream:
        stream.write(b"half")
        raise ConnectionError
    assert not target.exists()

    with creating(target.as_uri()) as straggler, creating(
        target.as_uri()
    ) as speculative:
        straggler.write(b"whole")
        speculative.write(b"whole")
    assert target.read_bytes() == b"whole"
