"""Exceptions for job failures that require operator action."""


class BlotterError(Exception):
    """Base class for errors that the CLI reports without a stack trace."""


class InputError(BlotterError):
    """The input is missing data that the job requires."""


class MissingArtifactError(BlotterError):
    """A required model or fitted state is missing and must be produced by an upstream job."""


class VerificationError(BlotterError):
    """A job's output failed validation."""


class SizeLimitExceededError(BlotterError):
    """A table that must be small, such as a model's centroids, exceeds its size limit."""


class StageError(BlotterError):
    """A training stage failed; `stage` holds its name."""

    def __init__(self, stage: str, cause: Exception):
        super().__init__(f"Stage '{stage}' failed: {cause}")
        self.stage = stage
