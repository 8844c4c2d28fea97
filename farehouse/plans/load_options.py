"""Fact table load options, persisted with the table so that later loads apply the same rules."""

from collections.abc import Iterable
from dataclasses import asdict, dataclass, replace
from datetime import datetime

from farehouse.operators.rules import DEFAULT_RULES, QualityRules
from farehouse.period import DEFAULT_CUT_OFF, Month, Period
from farehouse.sources.warehouse import Warehouse


@dataclass(frozen=True)
class LoadOptions:
    """Options for loading the fact table.

    rules: the period the fact table covers and the valid ranges for a trip.
    enforce_keys: fail a month that has an unknown code instead of loading it with orphans.
    deduplicate: drop exact duplicate records.
    cut_off: load this day only if it has a pickup at or before this time. None disables it.
    """

    rules: QualityRules = DEFAULT_RULES
    enforce_keys: bool = False
    deduplicate: bool = False
    cut_off: datetime | None = DEFAULT_CUT_OFF

    def over(self, period: Period) -> "LoadOptions":
        """Return a copy of these options with the given period."""
        return replace(self, rules=replace(self.rules, period=period))

    @property
    def note(self) -> dict:
        """The options serialized as a fact table note, read by :func:`read_stored_options`."""
        return {
            "options": asdict(self)
            | {"cut_off": self.cut_off and self.cut_off.isoformat()}
        }


DEFAULT_OPTIONS = LoadOptions()


def read_stored_options(warehouse: Warehouse) -> LoadOptions:
    """The options that the fact was built with, or the defaults if there is no fact yet."""
    serialized = warehouse.fact.notes().get("options")
    if serialized is None:
        return DEFAULT_OPTIONS
    period = Period(
        **{
            bound: Month(*month)
            for bound, month in serialized["rules"].pop("period").items()
        }
    )
    rules = QualityRules(
        period, **{name: tuple(bounds) for name, bounds in serialized["rules"].items()}
    )
    cut_off = serialized["cut_off"] and datetime.fromisoformat(serialized["cut_off"])
    return LoadOptions(**serialized | {"rules": rules, "cut_off": cut_off})


def resolve_load_options(
    warehouse: Warehouse, requested: LoadOptions | None, replacing: Iterable[Month] = ()
) -> LoadOptions:
    """Return the options for a fact table load: ``requested`` if given, else the stored options.

    Requested options may extend the period. Any other change raises ``ValueError`` unless
    ``replacing`` covers every loaded month, since the table would otherwise mix two sets of rules.
    """
    notes = warehouse.fact.notes()
    stored = read_stored_options(warehouse)
    if requested is None or "options" not in notes:
        return requested or stored
    retained_months = notes.get("months", {}).keys() - set(map(str, replacing))
    if retained_months and requested.over(stored.rules.period) != stored:
        raise ValueError(
            f"the fact was built with {stored}; rebuild it to change to {requested}"
        )
    return requested.over(requested.rules.period.extended_to(stored.rules.period))
