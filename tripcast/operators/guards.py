"""Errors raised by checks that stop a job before it writes anything."""


class NotEnoughRows(ValueError):
    """A batch is smaller than the minimum a job accepts."""


class MissingInput(ValueError):
    """A value a job needs (a home reading, a weather score) is absent."""
