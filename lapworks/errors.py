"""Exceptions that jobs raise to their caller or scheduler."""


class JobError(RuntimeError):
    """A job failed to complete some or all of its work."""


class MissingInputError(JobError):
    """A job's input is empty or is missing a required column."""


class IngestFailedError(JobError):
    """Some selected sessions had no laps. The other sessions and the manifest are still written."""

    def __init__(self, failures: int):
        super().__init__(
            f"{failures} session(s) could not be ingested; see the manifest"
        )
        self.failures = failures
