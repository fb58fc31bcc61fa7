"""Analysis settings. The defaults are defined and documented in ``presets/electron_id.toml``."""

import json
import tomllib
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, fields, replace
from functools import cache
from importlib import resources
from typing import Any, Self

from cutsmith.functions.binning import Axes, Binning
from cutsmith.operators.exploration import FrontierSettings
from cutsmith.operators.fitting import Model
from cutsmith.operators.genetic import GeneticSettings
from cutsmith.operators.matching import NtupleSpec
from cutsmith.operators.optimizer import OptimizerSettings
from cutsmith.operators.profiles import Profile, Profiles
from cutsmith.operators.selection import CLASSES


@dataclass(frozen=True)
class Settings:
    """Validated configuration for all jobs."""

    ntuple: NtupleSpec
    classes: Mapping[str, str]
    region_definitions: Mapping[str, str]
    regions: Sequence[str]
    cap_files: bool

    corrections: Profiles
    correction_models: Mapping[str, str]
    max_fit_evaluations: int
    stability_groups: Sequence[str]
    variables: Mapping[str, str]
    reweight_to: str
    reweight_grid: Axes
    train_ratio: float
    shuffle: bool
    split_seed: int
    inspected: Axes

    targets: Sequence[float]
    genetic_targets: Sequence[float]
    tags: Sequence[str]
    search_seed: int
    non_negative: bool
    training_caps: Mapping[str, int]
    inner_test: bool
    inner_ratio: float
    optimizer: OptimizerSettings
    frontier: FrontierSettings
    genetic: GeneticSettings
    genetic_objective: str
    n_trials: int
    training_report: bool

    monitored: Axes
    studied: Axes
    validation_reweighting: Mapping[str, int | Binning]
    validation_reweighted: str
    validation_reweight_to: str
    wp_sources: Mapping[str, str]
    default_working_points: Mapping[str, Mapping[str, Mapping[str, float]]]

    def __post_init__(self) -> None:
        if set(self.classes) != set(CLASSES):
            raise ValueError(
                f"classes must define exactly {CLASSES}, got {tuple(self.classes)}"
            )
        if not self.regions or not set(self.regions) <= set(self.region_definitions):
            raise ValueError(
                f"regions must be some of {tuple(self.region_definitions)}, got {tuple(self.regions)}"
            )
        if self.reweight_to not in (*CLASSES, "none"):
            raise ValueError(
                f"reweight_to must be one of {CLASSES} or 'none', got {self.reweight_to!r}"
            )
        fractions = (
            self.train_ratio,
            self.inner_ratio,
            *self.targets,
            *self.genetic_targets,
        )
        if not all(0 <= fraction <= 1 for fraction in fractions):
            raise ValueError(
                "inner_ratio, train_ratio and the target efficiencies must lie between 0 and 1"
            )
        if self.max_fit_evaluations < 1:
            raise ValueError(
                f"max_fit_evaluations must be positive, got {self.max_fit_evaluations}"
            )
        if {self.validation_reweighted, self.validation_reweight_to} != set(CLASSES):
            raise ValueError(
                f"validation_reweighted and validation_reweight_to must be one each of {CLASSES}"
            )
        if self.genetic_objective not in ("merit", "target"):
            raise ValueError(
                f"genetic_objective must be 'merit' or 'target', got {self.genetic_objective!r}"
            )
        for name, formula in self.correction_models.items():
            if name not in self.corrections:
                raise ValueError(
                    f"correction_models names {name!r}, which is not a correction"
                )
            Model.from_formula(formula)

    @property
    def region_predicates(self) -> dict[str, str]:
        """The predicate of each enabled region, keyed by region name."""
        return {name: self.region_definitions[name] for name in self.regions}

    def override(self, **overrides: Any) -> Self:
        """Return a copy with the given settings replaced. Values use the same format as a configuration file."""
        return replace(self, **_convert_config(overrides))


@cache
def standard_settings() -> Settings:
    """Return the settings for the standard electron identification."""
    return Settings(**_convert_config(load_preset("electron_id")))


def load_preset(name: str) -> dict[str, Any]:
    """Load a configuration from ``presets`` as a dict of raw values."""
    return tomllib.loads(
        resources.files("cutsmith")
        .joinpath(f"presets/{name}.toml")
        .read_text(encoding="utf-8")
    )


def decode_config(content: str, file_name: str) -> dict[str, Any]:
    """Parse a TOML, JSON or YAML configuration into a dict of raw values. YAML requires PyYAML."""
    if file_name.endswith(".toml"):
        return tomllib.loads(content)
    if file_name.endswith(".json"):
        return json.loads(content)
    if not file_name.endswith((".yaml", ".yml")):
        raise ValueError(
            f"a configuration file must end in .toml, .json, .yaml or .yml, got {file_name}"
        )
    try:
        import yaml
    except ImportError as error:
        raise ImportError(
            "reading a YAML configuration needs PyYAML; TOML and JSON need nothing"
        ) from error
    return yaml.safe_load(content)


def _make_dict_converter(convert: Callable[[Any], Any]) -> Callable[[Mapping], dict]:
    return lambda specs: {name: convert(spec) for name, spec in specs.items()}


_CONVERTERS = {
    "ntuple": lambda spec: NtupleSpec(**spec),
    "optimizer": lambda spec: OptimizerSettings(**spec),
    "frontier": lambda spec: FrontierSettings(**spec),
    "genetic": lambda spec: GeneticSettings(**spec),
    "validation_reweighting": _make_dict_converter(
        lambda spec: spec if isinstance(spec, int) else Binning.from_config(spec)
    ),
    "corrections": _make_dict_converter(Profile.from_config),
    **dict.fromkeys(
        ("reweight_grid", "inspected", "monitored", "studied"),
        _make_dict_converter(Binning.from_config),
    ),
}


def _convert_config(raw_config: Mapping[str, Any]) -> dict[str, Any]:
    unknown_keys = sorted(set(raw_config) - {field.name for field in fields(Settings)})
    if unknown_keys:
        raise ValueError(f"unknown settings: {', '.join(unknown_keys)}")
    return {
        key: _CONVERTERS[key](value) if key in _CONVERTERS else value
        for key, value in raw_config.items()
    }
