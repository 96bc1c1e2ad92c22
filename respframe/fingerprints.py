"""Fingerprint Python code to detect stale cached results.

The hash is based on loaded code rather than source files, so an edit affects it only once loaded. Comments, formatting,
docstrings and unreferenced code are ignored. Referenced helpers, classes, constants, defaults and closure values are
included recursively, as is the content of in-memory NumPy, pandas and Arrow tables. Installed third-party packages are
hashed by name and version, and their other objects, such as a session or a Spark DataFrame, by type only.
"""

import dis
import hashlib
import importlib
import inspect
import re
import sys
from argparse import Namespace
from array import array
from collections import deque
from collections.abc import Callable, Iterator, Mapping, Set
from contextlib import suppress
from datetime import date, time, timedelta
from enum import Enum
from functools import cached_property, partial
from numbers import Number
from pathlib import PurePath
from types import (
    CodeType,
    FunctionType,
    MemberDescriptorType,
    MethodType,
    ModuleType,
    SimpleNamespace,
)
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.types import DataType

_SCALAR_TYPES = (
    type(None),
    Number,
    np.generic,
    str,
    bytes,
    bytearray,
    date,
    time,
    timedelta,
    Enum,
    PurePath,
)
_REPR_TYPES = (*_SCALAR_TYPES, range, slice, array, np.dtype, Column, DataType)
# Storage locations and logging do not affect results.
_INFRASTRUCTURE_MODULES = (
    "respframe.session",
    "respframe.files",
    "respframe.reporting",
)
_EXTERNAL_PACKAGES = {"pyspark", "py4j", *sys.stdlib_module_names}
_INSTALLED_PATH_PATTERN = re.compile(r"[\\/](site|dist)-packages[\\/]")
_ATTRIBUTES_BY_TYPE = {
    partial: ("func", "args", "keywords"),
    MethodType: ("__func__", "__self__"),
    classmethod: ("__func__",),
    staticmethod: ("__func__",),
    property: ("fget",),
    cached_property: ("func",),
    re.Pattern: ("pattern", "flags"),
    SimpleNamespace: ("__dict__",),
    Namespace: ("__dict__",),
}


def code_hash(*functions: Callable | None) -> str:
    """Return a 16-digit hex hash that is stable across sessions for the same code and Python version."""
    modules = [
        __name__,
        *[
            getattr(getattr(function, "func", function), "__module__", "")
            for function in functions
        ],
    ]
    serialized = _FingerprintSerializer(
        {module.partition(".")[0] for module in modules if module}
    ).of(functions)
    return hashlib.sha256(repr(serialized).encode()).hexdigest()[:16]


class _FingerprintSerializer:
    """Serializes objects to nested lists of strings. Code in `packages` is traversed even in site-packages."""

    def __init__(self, packages: Set[str]):
        self._packages = packages
        self._seen: dict[int, tuple[int, Any]] = {}

    def of(self, obj: Any) -> Any:
        if isinstance(obj, _REPR_TYPES):
            return repr(obj)
        if content := _table_content(obj):
            return self.of(content)
        if isinstance(obj, Set):
            return sorted(
                repr(_FingerprintSerializer(self._packages).of(member))
                for member in obj
            )
        if isinstance(obj, tuple):
            return [self.of(member) for member in obj]
        if isinstance(obj, CodeType):
            return [
                [instr.opname, self.of(instr.argval)]
                for instr in dis.get_instructions(obj)
            ]
        if id(obj) in self._seen:
            return f"seen as {self._seen[id(obj)][0]}"
        self._seen[id(obj)] = (len(self._seen), obj)
        return self._of_compound(obj)

    def _of_compound(self, obj: Any) -> Any:
        if isinstance(obj, list | deque | Mapping):
            return self.of(tuple(obj.items() if isinstance(obj, Mapping) else obj))
        if attr_names := next(
            (
                names
                for cls, names in _ATTRIBUTES_BY_TYPE.items()
                if isinstance(obj, cls)
            ),
            None,
        ):
            return [self.of(getattr(obj, name)) for name in attr_names]
        if isinstance(obj, ModuleType):
            return _module_name_with_version(obj.__name__)
        if isinstance(obj, FunctionType) and self._is_followed(obj.__globals__):
            return self._of_function(obj)
        owner = obj if isinstance(obj, type) or inspect.isroutine(obj) else type(obj)
        if inspect.isroutine(obj) or not self._is_followed(
            _module_namespace(owner.__module__)
        ):
            name = getattr(obj, "__name__", None) if callable(obj) else None
            # A built-in method, such as a dict's `get`, depends on the object it is bound to.
            wrapped = (
                obj.__self__
                if inspect.isbuiltin(obj)
                else getattr(obj, "__dict__", {}).get("__wrapped__")
            )
            return [
                _module_name_with_version(getattr(owner, "__module__", None) or ""),
                owner.__qualname__,
                self.of((name, wrapped)),
            ]
        members = [
            (name, member)
            for name, member in _iter_attributes(obj)
            if _is_relevant_member(name, member)
        ]
        return [
            self.of(obj.__bases__ if obj is owner else owner),
            self.of(tuple(members)),
        ]

    def _of_function(self, function: FunctionType) -> Any:
        instrs = list(_iter_instructions(function.__code__))
        global_names = dict.fromkeys(
            instr.argval
            for instr in instrs
            if instr.opname in ("LOAD_GLOBAL", "LOAD_NAME")
        )
        dependencies = [
            function.__globals__[name]
            for name in global_names
            if name in function.__globals__
        ]
        for cell in function.__closure__ or ():
            with suppress(ValueError):
                dependencies.append(cell.cell_contents)
        for name in (
            instr.argval
            for instr in instrs
            if instr.opname == "IMPORT_NAME" and instr.argval
        ):
            with suppress(ImportError):
                dependencies.append(importlib.import_module(name))

        # Include only the module members that the function references. These may themselves be modules.
        referenced_names = dict.fromkeys(
            instr.argval for instr in instrs if instr.opcode in dis.hasname
        )
        visited_modules = set()
        for module in dependencies:
            if (
                isinstance(module, ModuleType)
                and module not in visited_modules
                and self._is_followed(vars(module))
            ):
                visited_modules.add(module)
                dependencies += [
                    vars(module)[name]
                    for name in referenced_names
                    if name in vars(module)
                ]
        return self.of(
            (
                function.__code__,
                function.__defaults__,
                function.__kwdefaults__,
                *dependencies,
            )
        )

    def _is_followed(self, namespace: Mapping[str, Any]) -> bool:
        module = namespace.get("__name__") or ""
        package = module.partition(".")[0]
        if module in _INFRASTRUCTURE_MODULES or package in _EXTERNAL_PACKAGES:
            return False
        return package in self._packages or not _INSTALLED_PATH_PATTERN.search(
            namespace.get("__file__") or ""
        )


def _table_content(obj: Any) -> tuple | None:
    """Return the dtypes, labels and values of an in-memory array or table, or None for any other object."""
    if isinstance(obj, np.ndarray | pd.Index):
        return str(obj.dtype), obj.tolist()
    if isinstance(obj, pd.Series):
        return str(obj.dtype), obj.name, obj.index, obj.tolist()
    if isinstance(obj, pd.DataFrame):
        return obj.index, *obj.items()
    if isinstance(obj, pa.Array | pa.ChunkedArray):
        return str(obj.type), obj.to_pylist()
    if isinstance(obj, pa.Table | pa.RecordBatch):
        return obj.column_names, *obj.columns
    return None


def _iter_attributes(obj: Any) -> Iterator[tuple[str, Any]]:
    """Yield (name, value) pairs from an object's `__dict__` and `__slots__`."""
    yield from getattr(obj, "__dict__", {}).items()
    for cls in type(obj).__mro__:
        for name, slot in vars(cls).items() if "__slots__" in vars(cls) else ():
            if isinstance(slot, MemberDescriptorType) and hasattr(obj, name):
                yield name, getattr(obj, name)


def _module_namespace(module: str) -> Mapping[str, Any]:
    return vars(sys.modules[module]) if module in sys.modules else {"__name__": module}


def _module_name_with_version(module: str) -> str:
    return (
        f"{module} {_module_namespace(module.partition('.')[0]).get('__version__', '')}"
    )


def _is_relevant_member(name: str, member: Any) -> bool:
    """Return False for dunder metadata, such as docstrings and line numbers, which does not affect behavior."""
    return not name.startswith("__") or inspect.isfunction(member)


def _iter_instructions(code: CodeType) -> Iterator[dis.Instruction]:
    for instr in dis.get_instructions(code):
        yield from (
            _iter_instructions(instr.argval)
            if isinstance(instr.argval, CodeType)
            else [instr]
        )
