"""Business parameters shared by planning and allocation."""

from dataclasses import dataclass
from enum import Enum
from itertools import count, islice, product
from string import ascii_uppercase


@dataclass(frozen=True)
class Recipe:
    """The bill of materials for a finished product that requires one unit of each component.

    Reports refer to components by position: the first is ``supply_1`` or "Supply A".
    """

    components: tuple[str, ...]
    product: str

    def __post_init__(self) -> None:
        if not self.components:
            raise ValueError("A recipe takes at least one component")
        if len(set(self.components)) < len(self.components):
            raise ValueError(
                f"A recipe names each component once, not {self.components}"
            )

    @property
    def letters(self) -> list[str]:
        """The component labels used in reports: A to Z, then AA, AB and so on."""
        labels = (
            label
            for length in count(1)
            for label in product(ascii_uppercase, repeat=length)
        )
        return ["".join(label) for label in islice(labels, len(self.components))]

    @property
    def supply_columns(self) -> list[str]:
        """The names of the columns that hold each component's units in weekly tables."""
        return [f"supply_{position}" for position in range(1, len(self.components) + 1)]


@dataclass(frozen=True)
class FallbackTier:
    """Defaults for a priority or segment that is missing from the customer master."""

    priority: int = 99
    segment: str = "Unknown"


class Lookahead(Enum):
    """How next week's demand contributes to the current week's build target."""

    OVERLAP = "overlap"
    """Each week targets its own demand plus the next week's. Used by allocation."""

    SHIFTED = "shifted"
    """Each week targets the next week's demand; the first also covers its own. Used by planning."""


# The product names used by the order and delivery feeds, and by the planning records.
ORDER_RECIPE = Recipe(("Subcomponent_1", "Subcomponent_2"), "Advanced_Chip")
PLANNING_RECIPE = Recipe(("A", "B"), "C")

DEFAULT_FALLBACK = FallbackTier()
