"""Version history of a warehouse's rules, stored next to its tables as numbered JSON files."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tillbook.rules import DEFAULT_RULES, Rules
from tillbook.storage import files

_APPLIED, _BEGUN = "applied.json", "begun.json"


class RulesMismatchError(ValueError):
    """Raised when a job's rules conflict with the rules the tables were built with."""


class RuleHistory:
    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder

    def latest(self) -> tuple[Rules | None, bool]:
        """Return the latest rules, if any, and whether they have been applied to all tables."""
        file_names = self._names()
        if not file_names:
            return None, True
        settings = json.loads(
            files.read_text(self._spark, f"{self._folder}/{file_names[-1]}")
        )
        return Rules.from_dict(settings), file_names[-1].endswith(_APPLIED)

    def resolve(
        self, requested: Rules = DEFAULT_RULES, while_changing: bool = False
    ) -> Rules:
        """Return the rules for reading the tables. Defaults to the stored rules and rejects any that differ."""
        stored, applied = self.latest()
        if not (applied or while_changing):
            raise RulesMismatchError(
                "the warehouse's rules are being changed; if that job has stopped, run it again"
            )
        if stored and requested is not DEFAULT_RULES and requested != stored:
            raise RulesMismatchError(
                "the warehouse was built with other rules; leave yours out, or apply them to it first"
            )
        return stored or requested

    def adopt(self, requested: Rules = DEFAULT_RULES) -> Rules:
        """Like `resolve`, but for writers. The first writer's rules are saved as the warehouse's rules."""
        if not self._names():
            self._add(requested, _APPLIED)
        return self.resolve(requested)

    @contextmanager
    def changing_to(self, rules: Rules) -> Iterator[None]:
        """Wrap a table rebuild that applies new rules. By default, `resolve` raises until the rebuild succeeds."""
        if self.latest() in ((rules, True), (None, True)):
            self.adopt(rules)
            yield
            return
        pending_path = self._add(rules, _BEGUN)
        yield
        files.rename(
            self._spark, pending_path, pending_path.removesuffix(_BEGUN) + _APPLIED
        )

    def _names(self) -> list[str]:
        return sorted(
            name
            for name in files.list_names(self._spark, self._folder)
            if name.endswith(".json")
        )

    def _add(self, rules: Rules, state: str) -> str:
        path = f"{self._folder}/{len(self._names()) + 1:06d}.{state}"
        files.write_text(self._spark, path, rules.to_json())
        return path
