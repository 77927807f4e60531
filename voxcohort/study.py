"""Study definitions: questionnaire scales, waves and their column names."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

# The Youth Self-Report scales: eight syndromes, then internalising, externalising and total problems.
SCALES = ("ad", "wd", "sc", "sp", "tp", "ap", "rb", "ab", "ip", "ep", "ts")

# At baseline, each scale has one flag for the 93rd and one for the 98th percentile of the norm group.
CUTOFFS = (93, 98)
BASELINE_FLAGS = tuple(
    f"ysr_{cutoff}_{scale}" for cutoff in CUTOFFS for scale in SCALES
)

# Maps each prodromal screening score to the label column that flags extreme changes in that score.
CHANGE_GROUPS = {
    "pq16_sum": "group_pq16",
    "pq14_delusions": "group_delusions",
    "pq14_hallucinations": "group_hallucinations",
}

SEED = 42


@dataclass(frozen=True)
class StudyWave:
    """A data collection wave, with the prefixes of its questionnaire and feature columns."""

    name: str
    questionnaire_prefix: str
    feature_prefix: str

    @property
    def scores(self) -> list[str]:
        """Names of the scale score columns."""
        return [f"{self.questionnaire_prefix}ysr_s{scale}" for scale in SCALES]

    @property
    def clinical_targets(self) -> list[str]:
        """Label columns indicating whether a scale is in the borderline or clinical range."""
        return [f"{self.questionnaire_prefix}ysr_93_98_{scale}" for scale in SCALES]

    @property
    def median_targets(self) -> list[str]:
        """Label columns indicating whether a scale score is above the cohort median."""
        return [f"{score}_binary" for score in self.scores]

    @property
    def targets(self) -> list[str]:
        """All binary label columns for this wave."""
        return self.clinical_targets + self.median_targets

    def features(self, columns: Iterable[str]) -> list[str]:
        """Return the acoustic feature columns in ``columns``, selected by name prefix rather than position."""
        questionnaire_prefixes = tuple(
            self.questionnaire_prefix + form for form in ("ysr_", "pq14_", "pq16_")
        )
        return [
            name
            for name in columns
            if name.startswith(self.feature_prefix)
            and not name.startswith(questionnaire_prefixes)
        ]


BASELINE = StudyWave("baseline", questionnaire_prefix="", feature_prefix="baseline_")
FOLLOWUP = StudyWave("T1", questionnaire_prefix="t1_", feature_prefix="t1_")
