"""Jobs put the folders they create under the session's shared folder."""

from __future__ import annotations

from txnforge.workspace import new_folder, shared_root


def test_folders_go_under_the_checkpoint_dir(spark, scratch):
    assert shared_root(spark) == f"{scratch}/checkpoints"
    first, second = new_folder(spark, "daily"), new_folder(spark, "daily")
    assert first.startswith(f"{scratch}/checkpoints/txnforge/daily-")
    assert first != second
