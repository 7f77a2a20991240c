"""Lineage tracking for study stages, used to detect stale or externally written outputs."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import Any, NamedTuple

from cohortforge.errors import UsageError
from cohortforge.sources.store import Store, get_version_name


class Stage(NamedTuple):
    """A step of a ``job`` that reads from the upstream stages in ``needs`` and writes the datasets in ``outputs``.

    ``choices`` holds any other parameters that affect the result. None means unknown and matches any recorded value.
    """

    name: str
    job: str
    needs: Sequence[Stage]
    outputs: Sequence[str]
    build: Callable[[], object]
    choices: Mapping[str, Any]

    def run(self, store: Store) -> None:
        """Build the stage and record its input and output versions."""
        input_versions = self._inputs(store)
        for upstream in self.needs:
            upstream._require_own_outputs(store)
        self.build()
        lineage = {
            "choices": self.choices,
            "read": input_versions,
            "written": self._outputs(store),
        }
        store.write_note(f"stage_records/{self.name}", lineage)

    def is_current(self, store: Store) -> bool:
        """Return whether the recorded lineage matches the current input versions, output versions and parameters."""
        lineage = store.read_note(f"stage_records/{self.name}")
        if not lineage or (lineage["read"], lineage["written"]) != (
            self._inputs(store),
            self._outputs(store),
        ):
            return False
        return all(
            value in (None, lineage["choices"].get(name))
            for name, value in self.choices.items()
        )

    def _outputs(self, store: Store) -> dict[str, str | None]:
        return {name: get_version_name(store.latest(name)) for name in self.outputs}

    def _inputs(self, store: Store) -> dict[str, str | None]:
        return {
            name: version
            for upstream in self.needs
            for name, version in upstream._outputs(store).items()
        }

    def _require_own_outputs(self, store: Store) -> None:
        recorded_versions = (store.read_note(f"stage_records/{self.name}") or {}).get(
            "written", {}
        )
        if mismatched := [
            name
            for name in self.outputs
            if get_version_name(store.required(name)) != recorded_versions.get(name)
        ]:
            raise UsageError(
                f"Stage '{self.name}' did not write the stored {', '.join(mismatched)}; run it again."
            )
