"""Simulate a job crash once all files are written, just before or after the commit."""

from contextlib import contextmanager
from unittest import mock

from tallywash.sources import files


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the entire application."""


@contextmanager
def stop_at_commit(after=False):
    original_create_text = files.create_text

    def inject_crash(*args):
        if after:
            original_create_text(*args)
        raise SimulatedCrash

    with mock.patch.object(files, "create_text", inject_crash):
        yield
