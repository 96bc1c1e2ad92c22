import os
import subprocess
import sys
from pathlib import Path
from types import ModuleType

import pytest

from respframe.fingerprints import code_hash

SOURCE = '''
import functools
import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import functions as F

import lab_tools

LIMITS = {"low": -2, "high": 2}
WEIGHTS = np.arange(3000)
PATTERN = re.compile("^KO_")
UNUSED = 1


@dataclass
class Scale:
    factor: float

    def apply(self, number):
        return number * self.factor


SCALE = Scale(1.5)
MERGE = functools.partial(F.max)


@functools.cache
def clip(number, margin=0):
    return min(LIMITS["high"] + margin, clip(-number) if number < 0 else number)


def unused():
    return 1


def load(names):
    """Loads."""
    import lab_extras

    kept = [PATTERN.sub("", name) for name in names if name not in {"n/a", "none", "null"}]
    return lab_tools.tidy(kept), lab_extras.SUFFIX, SCALE.apply(clip(WEIGHTS.sum())), MERGE
'''
TOOLS_SOURCE = (
    "def tidy(names):\n    return sorted(names)\n\ndef other():\n    return 'other'\n"
)
EXTRAS_SOURCE = "SUFFIX = '_a'\n"


@pytest.fixture
def hash_after(monkeypatch):
    """Gives the loader's hash in a made-up project in which one piece of text was replaced."""

    def edited(old="", new=""):
        assert not old or (TOOLS_SOURCE + EXTRAS_SOURCE + SOURCE).count(old) == 1
        for name, source in {
            "lab_tools": TOOLS_SOURCE,
            "lab_extras": EXTRAS_SOURCE,
            "loader": SOURCE,
        }.items():
            monkeypatch.setitem(sys.modules, name, module := ModuleType(name))
            exec(source.replace(old, new), vars(module))
        return code_hash(module.load)

    return edited


@pytest.mark.parametrize(
    ("old", "new"),
    [
        ('"none"', '"nothing"'),
        ("name not in", "name in"),
        ('"high": 2', '"high": 3'),
        ("np.arange(3000)", "np.arange(3000) * (np.arange(3000) != 1500)"),
        ("^KO_", "^KD_"),
        ("number * self.factor", "number / self.factor"),
        ("Scale(1.5)", "Scale(2.5)"),
        ("F.max", "F.min"),
        ("margin=0", "margin=1"),
        ("number < 0", "number < 1"),
        ("sorted(names)", "list(names)"),
        ("'_a'", "'_b'"),
    ],
)
def test_any_edit_to_what_a_function_uses_changes_its_hash(hash_after, old, new):
    assert hash_after(old, new) != hash_after()


@pytest.mark.parametrize(
    ("old", "new"),
    [
        ('"""Loads."""', '"""Loads the names."""\n    # A comment.\n'),
        ("@dataclass\n", "\n\n\n@dataclass\n"),
        ("UNUSED = 1", "UNUSED = 2"),
        ("return 1", "return 2"),
        ("'other'", "'another'"),
    ],
)
def test_comments_layout_and_unused_code_do_not(hash_after, old, new):
    assert hash_after(old, new) == hash_after()


def test_the_built_in_code_has_the_same_hashes_in_every_process():
    script = (
        "from respframe import PREPROCESSINGS, Matrix; from respframe.fingerprints import code_hash;"
        "from respframe.sources import contexts, studies;"
        "roots = [*dict(PREPROCESSINGS.items()).values(), Matrix, contexts._finish, studies.builtin_contexts];"
        "print(*map(code_hash, dict.fromkeys(roots)))"
    )
    first, second = (
        subprocess.check_output(
            [sys.executable, "-c", script],
            cwd=Path(__file__).parents[1],
            env=os.environ | {"PYTHONHASHSEED": seed},
        ).split()
        for seed in "12"
    )
    assert first == second and len(set(first)) == len(first) == 7


HOLDER_SOURCE = """
import array, collections, dataclasses, datetime, types

import numpy as np
import pandas as pd
import pyarrow as pa


@dataclasses.dataclass(slots=True)
class Limits:
    high: int


SETTING = {}


def load():
    return SETTING
"""


@pytest.mark.parametrize(
    "constant",
    [
        "Limits(NUMBER)",
        "types.SimpleNamespace(high=NUMBER)",
        "dict(high=NUMBER).get",
        "collections.deque([NUMBER])",
        "array.array('i', [NUMBER])",
        "datetime.time(NUMBER)",
        "np.bool_(NUMBER)",
        "pd.DataFrame(dict(dose=[*range(500), NUMBER, *range(500)]))",
        "pd.Series(['a'], index=[NUMBER])",
        "pa.table(dict(dose=[*range(500), NUMBER, *range(500)]))",
    ],
)
def test_a_constant_counts_by_its_content_whatever_holds_it(constant, monkeypatch):
    def hashed(number):
        module = ModuleType("lab_settings")
        monkeypatch.setitem(sys.modules, module.__name__, module)
        exec(
            HOLDER_SOURCE.format(constant.replace("NUMBER", str(number))), vars(module)
        )
        return code_hash(module.load)

    assert hashed(0) == hashed(0) != hashed(1)
