"""Durable journal of completed steps, used to resume interrupted jobs.

Jobs make each step idempotent and record it only after its writes succeed. A crash in between
reruns the step without losing or duplicating rows. Only one run of a job may be active at a time.
"""

from dataclasses import dataclass
from urllib.parse import quote_plus, unquote_plus

from meterlake.sources import storage
from meterlake.sources.lake import Lake


@dataclass(frozen=True)
class Journal:
    """A job's directory under `<root>/journal`, with an empty marker file per completed step.

    A marker either exists or does not, so steps are recorded atomically. Jobs share no state.
    """

    lake: Lake
    job: str

    def steps(self) -> dict[str, str]:
        """Return a mapping of completed steps to their notes."""
        marker_names = storage.list_child_names(self.lake.spark, self._folder)
        entries = (name.partition("=") for name in marker_names)
        return {unquote_plus(step): unquote_plus(note) for step, _, note in entries}

    def record(self, step: str, note: object = "") -> None:
        marker_name = f"{quote_plus(step)}={quote_plus(str(note))}"
        storage.create_marker(self.lake.spark, f"{self._folder}/{marker_name}")

    @property
    def _folder(self) -> str:
        return f"{self.lake.root}/journal/{quote_plus(self.job)}"
