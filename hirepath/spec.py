"""The vocabulary of a recruiting funnel, in one frozen value.

Every operator takes a ``FunnelSpec``; its defaults describe the standard funnel: six active
stages, three terminal stages, one marker label for rows whose stage was lost, and a stay that
is stale after seven days.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class FunnelSpec:
    # Active stages, in funnel order.
    active_stages: tuple[str, ...] = (
        "Sourced",
        "Contacted",
        "Recruiter Screen",
        "Hiring Manager",
        "Panel",
        "Offer",
    )
    # Stages that end a case.
    terminal_stages: tuple[str, ...] = ("Hired", "Rejected", "Withdrawn")
    # Label written when a stay's stage is unknown.
    invalid_marker: str = "InvalidStage"
    # Funnel steps and the stage labels that reach them, compared exactly as stored.
    steps: tuple[tuple[str, tuple[str, ...]], ...] = (
        ("sourced", ("Sourced",)),
        ("contacted", ("Contacted",)),
        ("screen", ("Recruiter Screen",)),
        ("interview", ("Hiring Manager", "Panel")),
        ("offer", ("Offer",)),
        ("hired", ("Hired",)),
        ("rejected", ("Rejected",)),
        ("withdrawn", ("Withdrawn",)),
    )
    # Steps of the conversion chain; each ratio divides a step by the one before it.
    conversion_steps: tuple[str, ...] = ("sourced", "contacted", "screen", "interview", "offer", "hired")
    # A finished stay is stale when it lasts strictly longer than this many days.
    stale_after_days: int = 7
    # Columns that identify a person re-entered under a new candidate id.
    duplicate_key: tuple[str, ...] = ("full_name", "current_company", "target_role")
    hired_label: str = "Hired"
    offer_label: str = "Offer"
    panel_label: str = "Panel"
    sourced_label: str = "Sourced"

    @property
    def valid_labels(self) -> tuple[str, ...]:
        return self.active_stages + self.terminal_stages

    @property
    def step_names(self) -> tuple[str, ...]:
        return tuple(name for name, _ in self.steps)

    def step_labels(self, step: str) -> tuple[str, ...]:
        return dict(self.steps)[step]

    def ratio_columns(self) -> list[tuple[str, str, str]]:
        """(ratio name, numerator step, denominator step) along the conversion chain."""
        chain = self.conversion_steps
        return [(f"{a}_to_{b}", b, a) for a, b in zip(chain, chain[1:])]


DEFAULT_SPEC = FunnelSpec()
