"""Exceptions for rejected input and failed model quality gates."""


class DataRejected(ValueError):
    """The input or request is invalid. The stage that raised this wrote no output for it."""


class GateFailed(RuntimeError):
    """A model failed a release or monitoring threshold. The results are already in its history."""
