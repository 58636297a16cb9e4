"""Library exceptions. A job that raises one of these has not published any output."""


class QuarterbookError(Exception):
    """Base class for all quarterbook exceptions."""


class MissingInputError(QuarterbookError):
    """A stage has no input, so continuing would publish an empty result."""


class ConstraintError(QuarterbookError):
    """Rows violate a declared type, check constraint, unique key or foreign key."""


class InvalidPageError(QuarterbookError, ValueError):
    """A page number or page size is out of range."""


class ScriptError(QuarterbookError):
    """A statement in a user-supplied SQL script failed."""


class ModelFitError(QuarterbookError):
    """Fitting did not produce a model of the required quality."""
