"""ledgerlens: account-risk scoring over a ledger of bank transfers, on Spark.

The library cleans a raw transfer ledger, turns every transfer into two
account-side legs, builds point-in-time behavioural features per account,
chooses positive-unlabeled training keys, fits and applies feature scaling,
trains a boosted-tree ensemble and flags the riskiest accounts.
Every step is a Spark job; only scalars, vocabularies, caps and
fitted models reach the Python driver.
"""

from ledgerlens.config import Params

__all__ = ["Params"]
