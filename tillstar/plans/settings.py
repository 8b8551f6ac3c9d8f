"""Load settings and the progress steps that a load reports."""

from collections.abc import Callable
from dataclasses import dataclass
from enum import StrEnum

from tillstar.functions.times import DEFAULT_FLOOR


class Step(StrEnum):
    """Checkpoints at which a load has committed a write."""

    ROWS_LANDED = "rows landed"
    MARK_STORED = "mark stored"
    STAGED = "staged"
    DIMENSIONS_WRITTEN = "dimensions written"
    FACTS_WRITTEN = "facts written"


class LoadStopped(Exception):
    """Raised to stop a load deliberately. The next load resumes from the persisted tables."""


def stop_after(last_step: Step) -> Callable[[Step], None]:
    """Return an ``on_step`` callback that stops the load the first time it completes ``last_step``."""

    def on_step(step: Step) -> None:
        if step is last_step:
            raise LoadStopped(f"stopped after: {step}")

    return on_step


@dataclass(frozen=True)
class LoadSettings:
    """Configuration for a load.

    Attributes:
        floor: Only sales strictly after this time are loaded into the star schema. Changing it also updates the
            existing star schema to match.
        start_from_scratch: Drop all tables first, including the run state.
        strict_documents: Fail on a document with a bad value. Incomplete documents are still only quarantined.
        strict_products: Fail before writing the dimension if a product has no key, conflicting attributes or text
            that exceeds the length limit.
        landing_slices: Land the documents in this many id ranges, committing the watermark after each, so that an
            interruption during a large backlog requires reprocessing only one range.
        on_step: Called after each :class:`Step`. It may raise to stop the load; the next load resumes from there.
    """

    floor: str = DEFAULT_FLOOR
    start_from_scratch: bool = False
    strict_documents: bool = False
    strict_products: bool = False
    landing_slices: int = 1
    on_step: Callable[[Step], None] | None = None

    def __post_init__(self) -> None:
        if self.landing_slices < 1:
            raise ValueError("a landing needs at least one slice")

    def reached(self, step: Step) -> None:
        if self.on_step:
            self.on_step(step)


DEFAULTS = LoadSettings()
