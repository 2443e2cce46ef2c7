"""Pipeline parameters with the defaults of the campaign-finding method."""

from __future__ import annotations

from dataclasses import dataclass, field, replace

# Detection names too generic to say anything about a campaign; any cluster
# holding one of them is not reported.  Exact, case-sensitive names.
GENERIC_FAMILIES = ("TROJ_GEN", "TROJ_GE", "Malware", "TROJ_GENERIC", "HI", "TROJ_SPNR")

# Sentinels written into the data for unknown values.
UNKNOWN_COUNTRY = "XXX"
UNKNOWN_INDUSTRY = "-"
UNKNOWN_INDUSTRY_LABEL = "Not specified"


@dataclass(frozen=True)
class PipelineConfig:
    """All knobs of the four stages, frozen so a run is described by one value."""

    # Stage 1: indexing and the train/test split of (host, family) pairs.
    seed: int = 42
    train_fraction: float = 0.8
    index_bucket_hex: int = 3  # 16**3 md5 buckets for dense id assignment
    on_malformed: str = "quarantine"  # "quarantine" keeps bad lines aside; "fail" stops the job

    # Stage 2: ALS grid, rank outermost.
    als_ranks: tuple[int, ...] = (10, 20)
    als_reg_params: tuple[float, ...] = (0.01, 0.1)
    als_max_iter: int = 15
    rating_mode: str = "binary"  # "binary" (every pair rates 1) or "count"
    implicit_prefs: bool = False
    als_blocks: int = 10  # results depend on it; raise it for large inputs
    als_item_blocks: int = 4  # blocks of families in the grid; each gets most host vectors in every iteration
    grid_parallelism: int = 4  # grid points fitted concurrently (each fit keeps its factors cached)

    # Stage 3: k-means and report filters.
    kmeans_k: int = 1600
    kmeans_max_iter: int = 200
    generic_families: tuple[str, ...] = field(default=GENERIC_FAMILIES)
    min_support: int = 3
    min_cluster_size: int = 2

    # Stage 4: matching detections to clusters.
    match: str = "contains"  # "contains" (substring of the raw name) or "exact"

    # File size; it does not change results.
    evidence_rows_per_file: int = 5_000_000

    def with_(self, **changes) -> "PipelineConfig":
        return replace(self, **changes)

    def grid(self) -> list[tuple[int, int, float]]:
        """(grid_pos, rank, reg_param) in the fixed search order, rank outermost."""
        points = []
        for rank in self.als_ranks:
            for reg in self.als_reg_params:
                points.append((len(points) + 1, rank, reg))
        return points


DEFAULT_CONFIG = PipelineConfig()
