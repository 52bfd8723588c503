import os

from barwise.session import ensure_checkpoint_dir, scratch_path


def test_scratch_paths_are_fresh_and_under_the_checkpoint_folder(spark):
    base = ensure_checkpoint_dir(spark).rstrip("/")
    a, b = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert a != b and a.startswith(base) and b.startswith(base)
