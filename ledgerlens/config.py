"""Parameters of the pipeline, with their defaults."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Params:
    """All tunable constants of the feature build and the model stage."""

    # Look-back window in days and the wider width tried when every key of a set is empty.
    window_days: int = 60
    fallback_days: int = 90
    # Unlabeled training keys chosen per alerted account.
    neg_pos_ratio: float = 20.0
    # Quantile of |amount| used to clip transfer amounts ledger-wide.
    amount_cap_q: float = 0.995
    # Quantiles bounding capped features.
    cap_lo_q: float = 0.005
    cap_hi_q: float = 0.995
    # Sample weight of unlabeled rows; alerted rows weigh 1.0.
    unlabeled_weight: float = 0.30
    # Cross-validation folds and the base seed (fold f uses seed + f).
    n_folds: int = 5
    seed: int = 42
    # Low score band used by the band models and their seeds.
    band_lo_q: float = 0.03
    band_hi_q: float = 0.15
    band_seeds: tuple[int, ...] = (42, 73, 101, 137)
    # Blend weight of the calibrated fold ensemble against the band score.
    blend_weight: float = 0.65
    # Assumed share of positives among accounts to score is 1 - public_negative_share.
    public_negative_share: float = 0.933
    min_flag_rate: float = 0.001
    flag_shift: float = 0.0
    # Boosted-tree settings.
    # Early-stopped fits start with gbt_first_rounds and may grow to gbt_max_iter; others fit gbt_rounds.
    gbt_first_rounds: int = 128
    gbt_max_iter: int = 2000
    gbt_rounds: int = 200
    gbt_step_size: float = 0.3
    gbt_max_depth: int = 4
    gbt_min_instances: int = 40
    gbt_subset_strategy: str = "0.8"
    early_stopping_patience: int = 100
    # Entropy smoothing constant of the windowed profiles.
    entropy_eps: float = 1e-12
    extra: dict = field(default_factory=dict)

    @property
    def flag_rate(self) -> float:
        """Share of accounts to flag, evaluated in binary doubles."""
        return max(self.min_flag_rate, 1.0 - self.public_negative_share)


DEFAULT = Params()

# Columns clipped to fitted quantile bounds, besides the channel and currency count columns.
CAPPED_BASE = [
    "tx_cnt", "in_cnt", "out_cnt", "active_days", "uniq_ctp",
    "amt_in_sum", "amt_out_sum", "amt_abs_mean", "amt_abs_std", "amt_max", "net_flow",
]
# Columns that become ln(1 + max(x, 0)) after clipping, in manifest order.
LOG_COLS = [
    "tx_cnt", "in_cnt", "out_cnt", "active_days", "uniq_ctp",
    "amt_in_sum", "amt_out_sum", "amt_abs_mean", "amt_abs_std", "amt_max",
]
# Columns that become sign(x) * ln(1 + |x|) after clipping.
SIGNED_LOG_COLS = ["net_flow"]

# Currency buckets: the two kept codes and the bucket for everything else, in column order.
CURRENCY_KEPT = ["TWD", "USD"]
CURRENCY_OTHER = "OTHER"
CURRENCY_BUCKETS = ["OTHER", "TWD", "USD"]
# Channel code given to a missing channel; always part of the vocabulary.
CHANNEL_UNKNOWN = "UNK"
