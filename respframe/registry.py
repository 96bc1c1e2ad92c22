"""Named extension points: contexts, preprocessing steps, embeddings, models and metrics."""

import inspect
from collections.abc import Callable
from typing import Generic, TypeVar

T = TypeVar("T")


class Registry(Generic[T]):
    """Registry of one kind of definition, keyed by the names used in configs and on the command line."""

    def __init__(self, kind: str):
        self.kind = kind
        self._entries: dict[str, tuple[T, str]] = {}

    def add(self, name: str, item: T, description: str | None = None) -> T:
        """Register `item`, using its docstring as the default description.

        Raises ValueError if a different item is already registered under `name`.
        """
        if name in self._entries and self._entries[name][0] != item:
            raise ValueError(f"{self.kind} {name!r} is already defined")
        self._entries[name] = (item, description or inspect.getdoc(item) or "")
        return item

    def register(self, name: str) -> Callable[[T], T]:
        """Decorator form of `add`."""
        return lambda item: self.add(name, item)

    def names(self) -> list[str]:
        return sorted(self._entries)

    def items(self) -> list[tuple[str, T]]:
        """Return (name, definition) pairs in registration order."""
        return [(name, item) for name, (item, _) in self._entries.items()]

    def get(self, name: str) -> T:
        return self._entry(name)[0]

    def describe(self, name: str) -> str:
        return self._entry(name)[1]

    def copy(self) -> "Registry[T]":
        """Return a shallow copy that can be extended without affecting this registry."""
        clone: Registry[T] = Registry(self.kind)
        clone._entries = dict(self._entries)
        return clone

    def _entry(self, name: str) -> tuple[T, str]:
        if name not in self._entries:
            raise ValueError(
                f"unknown {self.kind} {name!r}; choose one of {self.names()}"
            )
        return self._entries[name]
