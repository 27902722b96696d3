"""Deterministic assignment of patients to train/test splits and folds.

Each assignment uses only a salted hash of the patient number, so all of a patient's rows share a
split and fold. Assignments are stable across repartitioning, task retries and new patients.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitalspark.schema import PATIENT

DEFAULT_SEED = 42
TEST_FRACTION = 0.2
_SPLIT_BUCKETS = 10_000


def patient_hash(salt: int | str) -> Column:
    """Return a uniform 32-bit hash per patient, using MD5 so any SQL engine can reproduce it."""
    digest = F.md5(F.concat(F.lit(f"{salt}:"), F.col(PATIENT).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def assign_split(
    test_fraction: float = TEST_FRACTION, seed: int = DEFAULT_SEED
) -> Column:
    """Assign about ``test_fraction`` of the patients to 'test' and the rest to 'train'."""
    is_test = patient_hash(seed) % _SPLIT_BUCKETS < round(
        test_fraction * _SPLIT_BUCKETS
    )
    return F.when(is_test, "test").otherwise("train")


def assign_fold(num_folds: int, salt: str = "fold", seed: int = DEFAULT_SEED) -> Column:
    """Assign a zero-based fold, independent of the holdout split and of folds with other salts."""
    return (patient_hash(f"{salt}-{seed}") % num_folds).cast("int")
