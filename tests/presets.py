"""Preset files with ensembles small enough for tests."""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import asdict
from pathlib import Path

from foldspar.ml.learners import BoostedTrees, Forest, load_preset

_FAMILIES = {Forest: "forest", BoostedTrees: "boosted"}


def write_preset(path: Path, get_overrides: Callable[[str], dict]) -> str:
    """Write the main preset to `path`, applying `get_overrides(name)` to each learner."""
    preset = {
        name: {
            "family": _FAMILIES[type(learner)],
            **asdict(learner),
            **get_overrides(name),
        }
        for name, learner in load_preset("main").items()
    }
    path.write_text(json.dumps(preset))
    return str(path)
