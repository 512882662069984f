"""Declarative descriptions of the star schema a loader maintains."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Dimension:
    """A Type 1 dimension.

    ``source_key`` names the business id in the feed and ``business_key`` its
    name in the dimension. ``attributes`` maps each dimension attribute to the
    feed column it is taken from; when one id carries several values in a
    batch, the row that sorts last by ``pick_order`` (then by the value,
    NULLs last) wins. ``derived`` attributes are computed from the id itself
    and so cannot conflict.
    """

    name: str
    source_key: str
    business_key: str
    surrogate_key: str
    attributes: dict[str, str] = field(default_factory=dict)
    derived: dict[str, str] = field(default_factory=dict)
    pick_order: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [self.business_key, *self.attributes, *self.derived, self.surrogate_key]


@dataclass(frozen=True)
class Fact:
    """A fact table at the grain of its dimensions' surrogate keys."""

    name: str
    dimensions: tuple[Dimension, ...]
    measures: tuple[str, ...]
    keep_order: tuple[str, ...]

    @property
    def grain(self) -> list[str]:
        return [d.surrogate_key for d in self.dimensions]
