"""Fault injection for testing job recovery after a crash."""

from contextlib import contextmanager

import pytest


@contextmanager
def crash_after(owner, method, when=lambda *args: True):
    """Patch ``owner.method`` to raise after it completes, and assert that the block fails."""
    original = getattr(owner, method)

    def call_then_crash(*args, **kwargs):
        result = original(*args, **kwargs)
        if when(*args):
            raise RuntimeError("crash for the test")
        return result

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, method, call_then_crash)
        with pytest.raises(Exception, match="crash for the test"):
            yield
