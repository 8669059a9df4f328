"""Column roles of the display-ad impression data and the placement data."""

from __future__ import annotations

from dataclasses import dataclass, field

# Reserved vocabulary token standing for a missing categorical value.
MISSING_TOKEN = "__missing__"
# Token that pools the categories not kept by ``bucket_rare``.
OTHER_TOKEN = "__other__"

LABEL = "label"
NUMERIC = tuple(f"i{k}" for k in range(1, 14))
CATEGORICAL = tuple(f"c{k}" for k in range(1, 27))
FEATURES = NUMERIC + CATEGORICAL

PLACEMENT_LABEL = "clicked"
PLACEMENT_PREFIXES = ("ad", "chnlxad", "adxkwd", "chnlxadxkwd")
PLACEMENT_RATE_SUFFIXES = ("imp", "clk", "ctr", "coec")
PLACEMENT_NUMERIC = tuple(
    f"{p}_{s}" for p in PLACEMENT_PREFIXES for s in PLACEMENT_RATE_SUFFIXES
) + ("position_ctr", "chnlxposition_ctr")
PLACEMENT_EMBEDDED = ("keyword_embedding", "headline_embedding")

KNOWN_ROLES = ("numeric", "categorical", "embedded")


@dataclass(frozen=True)
class FeatureSpec:
    """Immutable description of a dataset's columns by role."""

    label: str = LABEL
    numeric: tuple[str, ...] = NUMERIC
    categorical: tuple[str, ...] = CATEGORICAL
    embedded: tuple[tuple[str, int], ...] = field(default_factory=tuple)

    @property
    def features(self) -> tuple[str, ...]:
        return self.numeric + self.categorical + tuple(n for n, _ in self.embedded)

    def narrowed(self, names) -> "FeatureSpec":
        """Keep only the requested features, each group in request order.

        Names without a role are skipped; duplicates are dropped.
        """
        wanted = list(dict.fromkeys(names))
        if not wanted:
            return self
        return FeatureSpec(
            label=self.label,
            numeric=tuple(n for n in wanted if n in self.numeric),
            categorical=tuple(n for n in wanted if n in self.categorical),
            embedded=tuple(e for n in wanted for e in self.embedded if e[0] == n),
        )


DISPLAY_ADS = FeatureSpec()
PLACEMENTS = FeatureSpec(
    label=PLACEMENT_LABEL,
    numeric=PLACEMENT_NUMERIC,
    categorical=("channel_id", "biz_ctgr_nm", "biz_cd"),
    embedded=tuple((n, 8) for n in PLACEMENT_EMBEDDED),
)
