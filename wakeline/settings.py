"""Job settings loaded from command-line flags, environment variables and a JSON file."""

import json
import os
from collections.abc import Callable, Mapping
from datetime import datetime
from pathlib import Path
from typing import Any

ENVIRONMENT_PREFIX = "WAKELINE_"


class SettingsError(ValueError):
    """Raised when missing or invalid settings prevent a job from starting."""


def require_settings(**settings: Any) -> None:
    """Fail fast with a `SettingsError` listing every missing or blank setting."""
    missing = [
        name
        for name, value in settings.items()
        if value is None or not str(value).strip()
    ]
    if missing:
        raise SettingsError(f"missing required settings: {', '.join(missing)}")


class Settings:
    """Resolves settings in order of precedence: flags, WAKELINE_<NAME> environment variables, then the file."""

    def __init__(
        self,
        flags: Mapping[str, Any],
        file: str | None = None,
        environment: Mapping[str, str] = os.environ,
    ):
        self._flags = flags
        self._environment = environment
        try:
            self._from_file = json.loads(Path(file).read_text()) if file else {}
        except (OSError, ValueError) as error:
            raise SettingsError(f"cannot read settings from {file}: {error}") from error

    def get(self, name: str, default: Any = None) -> Any:
        candidates = (
            self._flags.get(name),
            self._environment.get(ENVIRONMENT_PREFIX + name.upper()),
            self._from_file.get(name),
        )
        return next((value for value in candidates if value not in (None, "")), default)

    def required(self, *names: str) -> list[Any]:
        values = {name: self.get(name) for name in names}
        require_settings(**values)
        return list(values.values())

    def switch(self, name: str) -> bool:
        return str(self.get(name)).lower() in ("true", "1", "yes")

    def number(self, name: str, default: int | None = None) -> int | None:
        return self._converted(name, default, int, "a whole number")

    def moment(self, name: str) -> datetime | None:
        return self._converted(name, None, datetime.fromisoformat, "an ISO time")

    def _converted(
        self, name: str, default: Any, convert: Callable[[str], Any], expected: str
    ) -> Any:
        value = self.get(name)
        try:
            return default if value is None else convert(str(value))
        except ValueError:
            raise SettingsError(f"{name} must be {expected}, not {value!r}") from None
