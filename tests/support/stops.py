"""Fault injection helpers that simulate a crash just before or after a commit."""

from contextlib import contextmanager
from itertools import count
from unittest import mock

import pytest

from civicframe.sources.filesystem import Folder


@contextmanager
def stop_before_commit(n_finished=0):
    """Allow ``n_finished`` table commits, then fail the next write after its data is written but before it commits."""
    original_publish = Folder.publish_text
    commit_counter = count()

    def publish_or_fail(*args):
        if next(commit_counter) >= n_finished:
            raise RuntimeError("stopped")
        original_publish(*args)

    with mock.patch.object(Folder, "publish_text", publish_or_fail), pytest.raises(
        Exception, match="stopped"
    ):
        yield


@contextmanager
def stop_after_commit():
    """Allow the next table commit, then fail before the run can record its progress."""
    original_publish = Folder.publish_text

    def publish_and_fail(*args):
        original_publish(*args)
        raise RuntimeError("stopped")

    with mock.patch.object(Folder, "publish_text", publish_and_fail), pytest.raises(
        Exception, match="stopped"
    ):
        yield
